WITH daily AS {daily_top_lesson},
stacked AS (
    SELECT branch_id, true AS is_total, 'Total participants+staff' AS series, week_start, user_id FROM daily
    UNION ALL
    SELECT branch_id, false, track, week_start, user_id FROM daily WHERE track IS NOT NULL
)
SELECT branch_id, (dense_rank() OVER (PARTITION BY branch_id ORDER BY is_total DESC, series) - 1)::INT AS series_idx,
    is_total, series, week_idx, w.week_start, week_label,
    count(DISTINCT user_id) FILTER (s.week_start = w.week_start) AS active_users
FROM stacked s, {report_weeks} w
GROUP BY branch_id, is_total, series, week_idx, w.week_start, week_label
