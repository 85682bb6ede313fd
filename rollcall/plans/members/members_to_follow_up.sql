WITH daily AS (SELECT *, week_start > {run_date} - 28 AS recent FROM {daily_top_lesson})
SELECT branch_id, user_id, track,
    CASE WHEN count(DISTINCT week_start) FILTER (NOT recent) >= 3
            AND user_id NOT IN (SELECT user_id FROM daily WHERE recent) THEN 'absent'
        WHEN count(DISTINCT week_start) FILTER (recent) >= 2
            AND max(lesson_no) FILTER (recent) <= max(lesson_no) FILTER (NOT recent) THEN 'stalled' END AS reason,
    max(day) AS last_date, max(lesson_no) AS max_lesson
FROM daily
WHERE track IS NOT NULL
GROUP BY branch_id, user_id, track
HAVING reason IS NOT NULL
