SELECT *, visits / sum(visits) OVER b AS branch_share,
    row_number() OVER (b ORDER BY visits DESC, weekday, hour_of_day) = 1 AS is_peak
FROM (
    SELECT branch_id, dayofweek(day)::INT AS weekday, (event_epoch % 86400 // 3600)::INT AS hour_of_day,
        count(DISTINCT (user_id, day)) AS visits, count(DISTINCT user_id) AS users
    FROM {branch_events} GROUP BY ALL
)
WINDOW b AS (PARTITION BY branch_id)
