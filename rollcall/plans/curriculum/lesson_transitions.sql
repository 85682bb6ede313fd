SELECT track_id, from_no, to_no, count(*) AS moves, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY track_id, from_no) AS share,
    CASE WHEN to_no = from_no::BIGINT + 1 THEN 'next' WHEN to_no > from_no THEN 'skip' ELSE 'back' END AS kind
FROM (
    SELECT user_id, track_id, lesson_no AS to_no,
        lag(lesson_no) OVER (PARTITION BY user_id, track_id ORDER BY event_epoch, lesson_no) AS from_no
    FROM {lesson_events}
)
WHERE from_no <> to_no
GROUP BY track_id, from_no, to_no
