SELECT user_id, branch_id, m.role_id AS top_role_id, m.role_name AS top_role_name,
    list_sort(list(DISTINCT a.role_name)) AS staff_roles, min(modified_epoch) AS staff_since
FROM {member_details} m
JOIN {ranked_assignments} a USING (user_id)
WHERE a.is_staff AND m.staff = 'No'
GROUP BY ALL
