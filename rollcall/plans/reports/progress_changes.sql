WITH days_as_sent AS (
    SELECT * FROM {counted_events:-7} WHERE logged_epoch IS NULL OR logged_epoch < epoch({run_date} - 6)
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY lesson_no DESC, track_id) = 1
),
earlier AS (
    SELECT d.branch_id, user_id, track, max(lesson_no) AS max_lesson
    FROM days_as_sent d JOIN {member_details} m USING (user_id)
    WHERE full_name IS NOT NULL AND email IS NOT NULL AND joined_date IS NOT NULL AND track IS NOT NULL
    GROUP BY ALL
)
SELECT branch_id, user_id, track, earlier.max_lesson AS lesson_before, latest.max_lesson AS lesson_now,
    CASE WHEN lesson_before IS NULL THEN 'new' WHEN lesson_now IS NULL THEN 'gone'
        WHEN lesson_now > lesson_before THEN 'advanced' ELSE 'lower' END AS change
FROM earlier
FULL JOIN {member_progress} latest USING (branch_id, user_id, track)
WHERE lesson_before IS DISTINCT FROM lesson_now
