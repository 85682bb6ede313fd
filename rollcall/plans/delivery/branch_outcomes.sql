-- What becomes of each listed branch when the first and the last reported one cannot be written, but for the cause.
WITH runs AS (
    SELECT *, branch_id IN (min(branch_id) OVER (), max(branch_id) OVER ()) AS blocked FROM {weekly_report_all_branches}
),
listed AS (
    SELECT DISTINCT id AS branch_id FROM branch_directory
    WHERE id IS NOT NULL AND branch_name IS NOT NULL AND branch_email IS NOT NULL
        AND (branch_type IS NULL OR branch_type NOT IN (1, 7, 9))
)
SELECT branch_id, CASE r.blocked WHEN true THEN 'failed' WHEN false THEN 'complete' ELSE 'no_activity' END AS status,
    coalesce(c.messages, 0) AS messages, coalesce(c.archived_files, 0) AS archived_files, c.summary_rows,
    c.progress_rows, c.member_weeks, status <> 'complete' AS logged
FROM listed LEFT JOIN runs r USING (branch_id) LEFT JOIN (FROM runs WHERE NOT blocked) c USING (branch_id)
