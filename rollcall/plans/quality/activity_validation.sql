SELECT
    CASE WHEN day IS NULL THEN 'bad_time'
        WHEN day NOT BETWEEN {run_date} - 105 AND {run_date} THEN 'outside_period'
        WHEN m.user_id IS NULL THEN 'unknown_member'
        WHEN b.branch_id IS NULL THEN 'unknown_branch'
        WHEN y.type_id IS NULL THEN 'unknown_branch_type'
        WHEN y.type_id IN (1, 9) OR active IS NULL THEN 'excluded_branch'
        WHEN t.track_id IS NULL THEN 'unknown_track'
        WHEN t.track_id = 14 OR coalesce(category, 0) IN (0, 8) OR coalesce(track_type, 0) IN (0, 3)
            THEN 'excluded_track'
        WHEN l.lesson_id IS NULL THEN 'unknown_lesson'
        WHEN lesson_no IS NULL THEN 'unnumbered_lesson'
        ELSE 'counted' END AS outcome,
    count(*) AS events, count(DISTINCT e.user_id) AS users
FROM {dated_events} e
LEFT JOIN members m ON m.user_id = e.user_id
LEFT JOIN branches b ON b.branch_id = m.branch_id
LEFT JOIN branch_types y ON y.type_id = b.type_id
LEFT JOIN tracks t ON t.track_id = e.track_id
LEFT JOIN lessons l ON l.lesson_id = e.lesson_id
GROUP BY ALL
