WITH standing AS (
    SELECT user_id, modified_epoch, max(role_id) OVER (PARTITION BY user_id ORDER BY modified_epoch) AS role_id
    FROM {ranked_assignments}
    WHERE modified_epoch IS NOT NULL
)
SELECT user_id, (row_number() OVER w)::INT AS version, role_id, role_name,
    coalesce(role_name IN ('teacher', 'mentor', 'manager'), false) AS is_staff,
    valid_from, lead(valid_from) OVER w AS valid_to
FROM (SELECT user_id, role_id, min(modified_epoch) AS valid_from FROM standing GROUP BY ALL)
LEFT JOIN role_names USING (role_id)
WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
