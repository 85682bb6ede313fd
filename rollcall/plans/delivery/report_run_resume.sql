SELECT branch_id, messages, summary_rows, progress_rows, member_weeks, archived_files,
    if(branch_id = min(branch_id) OVER (), 1, 2) AS attempt
FROM {weekly_report_all_branches}
