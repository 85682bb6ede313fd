WITH history AS (
    SELECT 'activity' AS table_name, user_id, event_epoch AS epoch FROM activity
    UNION ALL
    SELECT 'role_assignments', user_id, modified_epoch FROM role_assignments
),
judged AS (
    SELECT table_name, h.user_id, h.user_id IS NOT NULL AND m.user_id IS NULL AS erased,
        CASE WHEN epoch BETWEEN 1 AND 2147483647
            THEN date_trunc('month', DATE '1970-01-01' + (epoch // 86400)::INT)::DATE END AS month_start
    FROM history h LEFT JOIN members m ON m.user_id = h.user_id
)
SELECT table_name, month_start, count(*) FILTER (erased) AS erased_rows,
    count(DISTINCT user_id) FILTER (erased) AS erased_users, count(*) FILTER (NOT erased) AS kept_rows,
    count(DISTINCT user_id) FILTER (NOT erased) AS kept_users
FROM judged GROUP BY ALL
