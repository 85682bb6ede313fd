SELECT user_id, track_id, min(event_epoch) AS start_epoch, max(event_epoch) AS end_epoch, count(*) AS records
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id, track_id ORDER BY event_epoch) AS session_no
    FROM (
        SELECT *, event_epoch - lag(event_epoch) OVER (PARTITION BY user_id, track_id ORDER BY event_epoch) AS pause
        FROM {usable_events} WHERE track_id IS NOT NULL
    )
)
GROUP BY user_id, track_id, session_no
