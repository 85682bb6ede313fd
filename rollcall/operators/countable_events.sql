-- The events that pass the report's rules, on any day.
SELECT e.*, l.lesson_no, n.track, b.branch_id, b.type_id
FROM {dated_events} e
JOIN members m ON m.user_id = e.user_id
JOIN lessons l ON l.lesson_id = e.lesson_id
JOIN tracks t ON t.track_id = e.track_id
JOIN branches b ON b.branch_id = m.branch_id
JOIN branch_types y ON y.type_id = b.type_id
LEFT JOIN track_names n ON n.name_id = t.name_id
WHERE l.lesson_no IS NOT NULL AND b.active IS NOT NULL AND b.type_id NOT IN (1, 9)
    AND t.category NOT IN (0, 8) AND t.track_type NOT IN (0, 3) AND t.track_id <> 14
