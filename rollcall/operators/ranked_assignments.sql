SELECT user_id, a.role_id, modified_epoch, role_name,
    coalesce(role_name IN ('teacher', 'mentor', 'manager'), false) AS is_staff
FROM (SELECT * REPLACE (if(role_id IN (24, 25, 28), 0, role_id) AS role_id) FROM role_assignments) a
LEFT JOIN role_names n ON n.role_id = a.role_id
WHERE user_id IS NOT NULL AND a.role_id IS NOT NULL
