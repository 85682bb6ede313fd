SELECT branch_id, week_idx, w.week_start, w.week_start + 6 AS week_end, week_label,
    count(DISTINCT user_id) FILTER (e.week_start = w.week_start) AS active_users
FROM {counted_events} e, {report_weeks} w
GROUP BY ALL
