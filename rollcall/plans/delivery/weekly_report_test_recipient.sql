SELECT branch_id, 'qa@example.org' AS recipient, subject, attachments, series_count AS summary_rows, progress_rows
FROM {delivery_manifest}
JOIN {report_sizes} USING (branch_id)
