SELECT *, CASE WHEN slope > 0 THEN 'up' WHEN slope < 0 THEN 'down' ELSE 'flat' END AS direction
FROM (
    SELECT branch_id, series AS track, round(regr_slope(active_users, week_idx), 6) AS slope,
        round(regr_intercept(active_users, week_idx), 6) AS intercept,
        CASE WHEN count(DISTINCT active_users) > 1 THEN corr(active_users, week_idx) ** 2 END AS r_squared
    FROM {branch_summary}
    WHERE NOT is_total
    GROUP BY ALL
)
