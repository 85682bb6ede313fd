WITH taken AS (
    SELECT user_id, track_id, min(event_epoch) AS began, max(event_epoch) AS ended,
        count(*) OVER (PARTITION BY track_id) AS takers
    FROM {lesson_events}
    GROUP BY user_id, track_id
),
sequels AS (
    SELECT a.*, b.track_id AS next_track_id, b.began AS next_began
    FROM taken a JOIN taken b ON b.user_id = a.user_id AND (b.began, b.track_id) > (a.began, a.track_id)
    QUALIFY row_number() OVER (PARTITION BY a.user_id, a.track_id ORDER BY b.began, b.track_id) = 1
)
SELECT track_id, next_track_id, count(*) AS learners, count(*) FILTER (ended > next_began) AS in_parallel,
    avg(next_began - began) / 86400 AS mean_days_later, learners / takers AS share
FROM sequels
GROUP BY track_id, next_track_id, takers
