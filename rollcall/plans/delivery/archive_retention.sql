SELECT run_date, branch_id, if(kept, 'kept', 'expired') AS status, if(kept, 3, 0)::BIGINT AS files_left,
    files_left AS files_listed, if(kept, progress_rows, NULL) AS progress_rows,
    if(kept, member_weeks, NULL) AS member_weeks
FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY run_date DESC) <= 2 AS kept
    FROM (FROM {reported_sizes:-28} UNION ALL FROM {reported_sizes} UNION ALL FROM {reported_sizes:-56})
)
