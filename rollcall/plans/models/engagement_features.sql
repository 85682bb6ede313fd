-- The columns of the segments that are observed rather than learned.
SELECT user_id, count(DISTINCT day) AS active_days, count(DISTINCT week_start) AS active_weeks,
    count(DISTINCT track_id) AS track_count, ({run_date} - max(day))::INT AS idle_days,
    count(DISTINCT day) FILTER (dayofweek(day) IN (0, 6)) / active_days AS weekend_share
FROM {usable_events}
GROUP BY user_id
