WITH active AS (SELECT branch_id, count(DISTINCT user_id) AS users FROM {counted_events} GROUP BY ALL),
coverage AS (
    SELECT coalesce(b.branch_id, d.id) AS branch_id, b.branch_id IS NOT NULL AS known, count(d.id) AS entries,
        count(d.branch_name || branch_email) FILTER (branch_type IS NULL OR branch_type NOT IN (1, 7, 9))
            AS kept_entries,
        coalesce(users, 0) AS active_users, coalesce(bool_or(b.branch_name <> d.branch_name), false) AS name_differs
    FROM branches b
    FULL JOIN branch_directory d ON d.id = b.branch_id
    LEFT JOIN active a ON a.branch_id = b.branch_id
    GROUP BY ALL
)
SELECT branch_id, entries, kept_entries, active_users,
    CASE WHEN entries = 0 THEN 'unlisted' WHEN kept_entries = 0 THEN 'filtered' WHEN NOT known THEN 'unknown_branch'
        WHEN active_users = 0 THEN 'no_activity' ELSE 'reported' END AS status,
    name_differs
FROM coverage
WHERE branch_id IS NOT NULL
