WITH links(child, parent, ids, keys) AS (
    VALUES
        ('activity.user_id', 'members', ARRAY(SELECT user_id FROM activity), ARRAY(SELECT user_id FROM members)),
        ('activity.track_id', 'tracks', ARRAY(SELECT track_id FROM activity), ARRAY(SELECT track_id FROM tracks)),
        ('activity.lesson_id', 'lessons', ARRAY(SELECT lesson_id FROM activity), ARRAY(SELECT lesson_id FROM lessons)),
        ('members.branch_id', 'branches', ARRAY(SELECT branch_id FROM members), ARRAY(SELECT branch_id FROM branches)),
        ('tracks.name_id', 'track_names', ARRAY(SELECT name_id FROM tracks), ARRAY(SELECT name_id FROM track_names)),
        ('role_assignments.user_id', 'members',
            ARRAY(SELECT user_id FROM role_assignments), ARRAY(SELECT user_id FROM members)),
        ('role_assignments.role_id', 'role_names',
            ARRAY(SELECT role_id FROM role_assignments), ARRAY(SELECT role_id FROM role_names)),
        ('branches.type_id', 'branch_types',
            ARRAY(SELECT type_id FROM branches), ARRAY(SELECT type_id FROM branch_types)),
        ('branch_directory.id', 'branches',
            ARRAY(SELECT id FROM branch_directory), ARRAY(SELECT branch_id FROM branches)),
        ('branch_directory.branch_type', 'branch_types',
            ARRAY(SELECT branch_type FROM branch_directory), ARRAY(SELECT type_id FROM branch_types))
),
orphans AS (
    SELECT child, id, count(*) AS n
    FROM (SELECT child, unnest(ids) AS id FROM links)
    ANTI JOIN (SELECT child, unnest(keys) AS id FROM links) USING (child, id)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT child, parent, len(ids) AS child_rows, len(list_filter(ids, lambda id: id IS NULL)) AS null_rows,
    coalesce(lost_rows, 0)::BIGINT AS orphan_rows, coalesce(lost_keys, 0) AS orphan_keys, worst_key,
    len(keys) - len(list_distinct(ids)) + orphan_keys AS unused_parents
FROM links
LEFT JOIN (
    SELECT child, sum(n) AS lost_rows, count(*) AS lost_keys, first(id ORDER BY n DESC, id) AS worst_key
    FROM orphans GROUP BY child
) USING (child)
