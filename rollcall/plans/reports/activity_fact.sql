SELECT user_id, first_name, last_name, email, joined_date, track, day AS lesson_date, lesson_no,
    d.branch_id, branch_name, role_id, role_name
FROM {daily_top_lesson} d
JOIN {member_details} m USING (user_id)
JOIN branches b ON b.branch_id = d.branch_id
