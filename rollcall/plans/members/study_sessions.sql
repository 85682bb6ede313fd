WITH numbered AS (
    SELECT *, (sum(opens) OVER (PARTITION BY user_id ORDER BY event_epoch))::BIGINT AS session_no
    FROM (
        SELECT *,
            if(event_epoch - lag(event_epoch) OVER (PARTITION BY user_id ORDER BY event_epoch) <= 1800, 0, 1) AS opens
        FROM (SELECT DISTINCT user_id, track_id, event_epoch, lesson_id FROM {usable_events})
    )
)
SELECT user_id, session_no, start_epoch, end_epoch, count(*) AS events, count(DISTINCT track_id) AS track_count,
    count(DISTINCT lesson_id) AS page_count, min(lesson_id) FILTER (event_epoch = start_epoch) AS first_lesson_id,
    max(lesson_id) FILTER (event_epoch = end_epoch) AS last_lesson_id,
    start_epoch - lag(end_epoch) OVER (PARTITION BY user_id ORDER BY session_no) AS pause_seconds
FROM (
    SELECT *, min(event_epoch) OVER s AS start_epoch, max(event_epoch) OVER s AS end_epoch
    FROM numbered WINDOW s AS (PARTITION BY user_id, session_no)
)
GROUP BY user_id, session_no, start_epoch, end_epoch
