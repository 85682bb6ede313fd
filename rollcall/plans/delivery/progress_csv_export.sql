SELECT branch_id, 0::BIGINT AS record_no,
    ['', 'full name', 'staff', 'email', 'joined', 'track', 'attendance in last 15 weeks', 'Max lesson entered']
        || (SELECT list(week_label ORDER BY week_idx) FROM {report_weeks}) AS cells,
    true AS has_bom
FROM (SELECT DISTINCT branch_id FROM {counted_events})
UNION ALL
SELECT branch_id, row_idx + 1,
    [row_idx::VARCHAR, full_name, staff, email, joined, track, attendance::VARCHAR, max_lesson::VARCHAR]
        || list_transform([*COLUMNS('week_')], lambda lesson: coalesce(lesson::VARCHAR, '')),
    true
FROM {member_progress}
