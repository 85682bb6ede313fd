SELECT user_id, role_id, role_name,
    role_name IS NOT DISTINCT FROM 'teacher' AS is_teacher, role_name IS NOT DISTINCT FROM 'mentor' AS is_mentor,
    role_name IS NOT DISTINCT FROM 'manager' AS is_manager, role_name IS NOT DISTINCT FROM 'student' AS is_student,
    role_name IS NOT DISTINCT FROM 'graduate' AS is_graduate, staff
FROM {member_details}
