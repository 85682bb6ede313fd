-- The size of each active branch's report.
SELECT s.*, coalesce(progress_rows, 0) AS progress_rows, coalesce(attendance_sum, 0)::BIGINT AS attendance_sum
FROM (
    SELECT {run_date} AS run_date, branch_id, count(DISTINCT series_idx) AS series_count, count(*) AS summary_cells,
        (sum(active_users) FILTER (is_total))::BIGINT AS member_weeks
    FROM {branch_summary} GROUP BY branch_id
) s
LEFT JOIN (
    SELECT branch_id, count(*) AS progress_rows, sum(attendance) AS attendance_sum FROM {member_progress} GROUP BY ALL
) USING (branch_id)
