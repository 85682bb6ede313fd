-- The columns of the branch forecast that are observed rather than learned.
SELECT branch_id, {run_date:-31} + 7 * ahead::INT AS week_start, count(*) FILTER (week = ahead) AS actual_users,
    count(*) FILTER (week BETWEEN -15 AND -1) / 15 AS baseline
FROM (SELECT DISTINCT branch_id, user_id, (week_start - {run_date:-31}) // 7 AS week FROM {branch_events}),
    range(4) weeks(ahead)
GROUP BY branch_id, ahead
HAVING min(week) < 0
