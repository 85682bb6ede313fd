SELECT *, product((at_risk - left_users) / at_risk) OVER (PARTITION BY track_id ORDER BY duration_weeks) AS survival
FROM (
    SELECT track_id, duration_weeks,
        (sum(count(*)) OVER (PARTITION BY track_id ORDER BY duration_weeks DESC))::BIGINT AS at_risk,
        count(*) FILTER (has_left) AS left_users, count(*) FILTER (NOT has_left) AS censored_users
    FROM (
        SELECT track_id, ((max(day) - min(day)) // 7)::INT AS duration_weeks, max(day) < {run_date} - 27 AS has_left
        FROM {usable_events} WHERE track_id IS NOT NULL GROUP BY user_id, track_id
    )
    GROUP BY track_id, duration_weeks
)
