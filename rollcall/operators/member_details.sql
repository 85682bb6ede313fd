-- Every member with join day, display name and highest role.
SELECT m.*, role_id, role_name, if(is_staff, 'Yes', 'No') AS staff,
    CASE WHEN joined_epoch BETWEEN 0 AND 2147483647 THEN DATE '1970-01-01' + (joined_epoch // 86400)::INT END
        AS joined_date,
    array_to_string(list_transform(
        regexp_extract_all(first_name || ' ' || last_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS full_name
FROM members m
LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM {ranked_assignments} ORDER BY role_id DESC) USING (user_id)
