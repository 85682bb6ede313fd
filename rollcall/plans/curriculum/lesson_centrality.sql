WITH RECURSIVE edges AS (
    SELECT origin, lesson_id, count(DISTINCT user_id) AS weight,
        weight / sum(weight) OVER (PARTITION BY origin) AS share
    FROM (
        SELECT user_id, lesson_id, lag(lesson_id) OVER (PARTITION BY user_id ORDER BY event_epoch, lesson_id) AS origin
        FROM {usable_events} JOIN lessons USING (lesson_id)
    )
    WHERE origin <> lesson_id
    GROUP BY origin, lesson_id
),
pages AS (
    SELECT lesson_id, 1 / count(*) OVER () AS even, lesson_id IN (SELECT origin FROM edges) AS leads_on FROM lessons
),
matrix AS (
    SELECT a.lesson_id AS origin, b.lesson_id, b.even, if(a.leads_on, coalesce(share, 0), b.even) AS share
    FROM pages a CROSS JOIN pages b
    LEFT JOIN edges e ON e.origin = a.lesson_id AND e.lesson_id = b.lesson_id
),
scores(step, lesson_id, score) AS (
    SELECT 0, lesson_id, even FROM pages
    UNION ALL
    SELECT step + 1, m.lesson_id, 0.15 * even + 0.85 * sum(score * share)
    FROM scores s JOIN matrix m ON m.origin = s.lesson_id
    WHERE step < 20
    GROUP BY step, m.lesson_id, even
)
SELECT lesson_id, score, coalesce(sum(weight), 0)::BIGINT AS in_weight
FROM scores LEFT JOIN edges USING (lesson_id)
WHERE step = 20
GROUP BY ALL
