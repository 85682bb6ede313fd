WITH RECURSIVE cleaned AS (
    SELECT user_id, branch_id, lower(trim(email, ' ')) AS email,
        nullif(lower(trim(first_name, ' ')), '') AS first_name, nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM members
),
links AS (
    SELECT a.user_id, b.user_id AS other FROM cleaned a JOIN cleaned b USING (email)
    WHERE email LIKE '%@%' AND email NOT LIKE '%.invalid'
    UNION
    SELECT a.user_id, b.user_id FROM cleaned a JOIN cleaned b USING (first_name, last_name, branch_id)
),
reach(user_id, other) AS (
    SELECT * FROM links WHERE user_id <> other
    UNION
    SELECT r.user_id, l.other FROM reach r JOIN links l ON l.user_id = r.other
)
SELECT r.user_id, min(other) AS group_id, count(*) AS group_size, count(DISTINCT branch_id) AS branch_count
FROM reach r JOIN members m ON m.user_id = r.other
GROUP BY ALL
