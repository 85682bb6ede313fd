WITH weekly AS (
    SELECT branch_id, w.week_start, back, count(*) FILTER (e.week_start = w.week_start) AS active_users
    FROM (SELECT DISTINCT branch_id, user_id, week_start FROM {branch_events}) e,
        (SELECT back, {run_date} - (dayofweek({run_date}) + 7 * back)::INT AS week_start FROM range(1, 42) t(back)) w
    GROUP BY ALL
),
judged AS (
    SELECT a.branch_id, a.week_start, a.active_users, median(b.active_users) AS baseline,
        greatest(mad(b.active_users::DOUBLE), 1) AS spread
    FROM weekly a JOIN weekly b ON b.branch_id = a.branch_id AND b.back - a.back BETWEEN 1 AND 8
    WHERE a.back <= 33
    GROUP BY ALL
)
SELECT *,
    CASE WHEN active_users < baseline - 3 * spread THEN 'drop' WHEN active_users > baseline + 3 * spread THEN 'spike'
        ELSE 'normal' END AS flag
FROM judged
