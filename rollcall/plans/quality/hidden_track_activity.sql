SELECT e.branch_id, e.track, e.week_start, count(DISTINCT user_id) AS all_users,
    count(DISTINCT user_id) FILTER (d.track = e.track) AS reported_users, all_users - reported_users AS hidden_users,
    count(DISTINCT (user_id, day)) FILTER (d.track IS DISTINCT FROM e.track) AS hidden_days
FROM {counted_events} e
JOIN {daily_top_lesson} d USING (user_id, day)
WHERE e.track IS NOT NULL AND e.week_start >= {run_date} - 105
GROUP BY e.branch_id, e.track, e.week_start
