SELECT branch_id, week_start, week_label, count(DISTINCT user_id) AS active_users
FROM {counted_events}
JOIN {report_weeks} USING (week_start)
GROUP BY ALL
