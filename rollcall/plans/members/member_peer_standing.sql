SELECT *, rank() OVER (PARTITION BY branch_id, track ORDER BY max_lesson DESC, active_days DESC) AS branch_rank,
    count(*) OVER (PARTITION BY track) AS track_users,
    cume_dist() OVER (PARTITION BY track ORDER BY max_lesson) AS school_percentile
FROM (
    SELECT branch_id, user_id, track, max(lesson_no) AS max_lesson, count(*) AS active_days
    FROM {daily_top_lesson} WHERE track IS NOT NULL GROUP BY ALL
)
