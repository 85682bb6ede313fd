WITH RECURSIVE paths AS (
    SELECT track_id, max(lesson_no) AS lesson_no, max(day) < {run_date} - 27 AS long_ago,
        lead(max(lesson_no)) OVER (PARTITION BY user_id, track_id ORDER BY week_start) AS next_no
    FROM {lesson_events}
    GROUP BY user_id, track_id, week_start
),
counts AS (
    SELECT track_id, lesson_no, next_no, count(*) FILTER (next_no IS NOT NULL OR long_ago) AS n,
        lesson_no = max(lesson_no) OVER (PARTITION BY track_id) AS is_end
    FROM paths
    GROUP BY track_id, lesson_no, next_no
),
odds(step, track_id, lesson_no, moves, finish_odds) AS (
    SELECT DISTINCT 0, track_id, lesson_no, 0::BIGINT, is_end::DOUBLE FROM counts
    UNION ALL
    SELECT step + 1, c.track_id, c.lesson_no, (sum(n) FILTER (o.lesson_no = c.lesson_no))::BIGINT AS leaving,
        if(is_end, 1, coalesce(sum(n * finish_odds) FILTER (o.lesson_no = c.next_no) / leaving, 0))
    FROM counts c JOIN odds o ON o.track_id = c.track_id
    WHERE step < 15
    GROUP BY step, c.track_id, c.lesson_no, is_end
)
SELECT * EXCLUDE (step) FROM odds WHERE step = 15
