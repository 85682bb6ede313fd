SELECT branch_id, series_idx, s.series, week_idx, active_users, if(is_total, value, NULL) AS trend,
    'qa@example.org' AS recipient, 'Weekly report for 12' AS subject, progress_rows
FROM {branch_summary} s
JOIN {chart_series} c USING (branch_id, week_idx)
JOIN {report_sizes} USING (branch_id)
WHERE branch_id = 12 AND kind = 'trend'
