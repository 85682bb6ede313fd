SELECT d.branch_id, user_id, row_number() OVER (PARTITION BY d.branch_id ORDER BY user_id, track) - 1 AS row_idx,
    full_name, staff, email, strftime(joined_date, '%b %y') AS joined, track,
    count(DISTINCT week_start) AS attendance, max(lesson_no) AS max_lesson,
    max(lesson_no) FILTER (week_idx = 0) AS week_00,
    max(lesson_no) FILTER (week_idx = 1) AS week_01,
    max(lesson_no) FILTER (week_idx = 2) AS week_02,
    max(lesson_no) FILTER (week_idx = 3) AS week_03,
    max(lesson_no) FILTER (week_idx = 4) AS week_04,
    max(lesson_no) FILTER (week_idx = 5) AS week_05,
    max(lesson_no) FILTER (week_idx = 6) AS week_06,
    max(lesson_no) FILTER (week_idx = 7) AS week_07,
    max(lesson_no) FILTER (week_idx = 8) AS week_08,
    max(lesson_no) FILTER (week_idx = 9) AS week_09,
    max(lesson_no) FILTER (week_idx = 10) AS week_10,
    max(lesson_no) FILTER (week_idx = 11) AS week_11,
    max(lesson_no) FILTER (week_idx = 12) AS week_12,
    max(lesson_no) FILTER (week_idx = 13) AS week_13,
    max(lesson_no) FILTER (week_idx = 14) AS week_14
FROM {daily_top_lesson} d
JOIN {member_details} m USING (user_id)
LEFT JOIN {report_weeks} w USING (week_start)
WHERE full_name IS NOT NULL AND email IS NOT NULL AND joined_date IS NOT NULL AND track IS NOT NULL
GROUP BY d.branch_id, user_id, full_name, staff, email, joined_date, track
