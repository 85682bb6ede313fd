SELECT branch_id, messages, recipients, series_count AS summary_rows, progress_rows, r.member_weeks, attendance_sum,
    summary_cells + 15 AS chart_points, slope, 3::BIGINT AS archived_files
FROM (
    SELECT branch_id, count(*) AS messages, list(recipient ORDER BY recipient) AS recipients
    FROM {delivery_manifest} GROUP BY ALL
)
JOIN {report_sizes} r USING (branch_id)
JOIN {activity_trend} USING (branch_id)
