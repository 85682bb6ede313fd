WITH judged AS (
    SELECT user_id, track_id, event_epoch, lesson_id, day AS event_date,
        CASE WHEN day IS NULL THEN 'bad_time' WHEN user_id IS NULL THEN 'no_user' WHEN track_id IS NULL THEN 'no_track'
            WHEN lesson_id IS NULL THEN 'no_lesson' ELSE 'stored' END AS outcome
    FROM {dated_events}
)
SELECT outcome, event_date, count(*) AS records, count(DISTINCT user_id) AS users
FROM (
    SELECT DISTINCT * FROM judged WHERE outcome = 'stored'
    UNION ALL
    SELECT * FROM judged WHERE outcome <> 'stored'
)
GROUP BY ALL
