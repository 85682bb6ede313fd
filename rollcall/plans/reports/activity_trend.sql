SELECT branch_id, round(regr_slope(active_users, week_idx), 6) AS slope,
    round(regr_intercept(active_users, week_idx), 6) AS intercept, sum(active_users)::BIGINT AS member_weeks
FROM {weekly_active_users}
GROUP BY ALL
