WITH firsts AS (SELECT user_id, track_id, lesson_no, min(event_epoch) AS opened FROM {lesson_events} GROUP BY ALL),
steps AS (
    SELECT track_id, a.lesson_no, b.opened - a.opened AS seconds
    FROM firsts a JOIN firsts b USING (user_id, track_id)
    WHERE b.lesson_no = a.lesson_no::BIGINT + 1 AND b.opened >= a.opened
)
SELECT track_id, lesson_no, count(*) AS learners, avg(seconds) AS mean_seconds,
    min(seconds) FILTER (100 * place >= 50 * n) AS p50_seconds,
    min(seconds) FILTER (100 * place >= 90 * n) AS p90_seconds, count(*) FILTER (seconds > 1209600) AS over_two_weeks
FROM (
    SELECT *, row_number() OVER (w ORDER BY seconds) AS place, count(*) OVER w AS n
    FROM steps WINDOW w AS (PARTITION BY track_id, lesson_no)
)
GROUP BY ALL
