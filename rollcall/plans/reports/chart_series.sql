WITH summary AS {branch_summary}
SELECT branch_id, if(is_total, 'total', 'bar') AS kind, series, week_idx, week_label, active_users::DOUBLE AS value
FROM summary
UNION ALL
SELECT branch_id, 'trend', 'Trendline (Total P+S)', week_idx, week_label,
    round(regr_intercept(active_users, week_idx) OVER b + week_idx * regr_slope(active_users, week_idx) OVER b, 6)
FROM summary
WHERE is_total
WINDOW b AS (PARTITION BY branch_id)
