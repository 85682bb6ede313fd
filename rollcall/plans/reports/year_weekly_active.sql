WITH weeks AS (
    SELECT (row_number() OVER (ORDER BY day) - 1)::INT AS week_idx, day::DATE AS week_start
    FROM range(make_date(year({run_date}) - 1, 1, 1), make_date(year({run_date}) + 1, 1, 1), INTERVAL 1 DAY) days(day)
    WHERE dayofweek(day) = 0
),
attended AS (
    SELECT DISTINCT branch_id, user_id, week_start FROM {countable_events} WHERE year({run_date}) - year(day) IN (0, 1)
)
SELECT branch_id, week_idx, w.week_start, w.week_start + 6 AS week_end,
    strftime(w.week_start, '%d/%m/%Y') || '-' || strftime(w.week_start + 6, '%d/%m/%Y') AS week_label,
    count(*) FILTER (a.week_start = w.week_start) AS active_users
FROM attended a, weeks w
GROUP BY ALL
