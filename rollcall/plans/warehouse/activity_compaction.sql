SELECT day AS event_date, count(*) AS events, (sum(copies) - count(*))::BIGINT AS copies_removed,
    count(DISTINCT user_id) AS users, max(first_logged) AS last_logged
FROM (
    SELECT user_id, track_id, event_epoch, lesson_id, day, min(logged_epoch) AS first_logged, count(*) AS copies
    FROM {dated_events} GROUP BY ALL
)
GROUP BY ALL
