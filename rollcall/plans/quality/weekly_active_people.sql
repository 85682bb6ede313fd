SELECT branch_id, week_start, count(DISTINCT user_id) AS active_users,
    active_users - count(DISTINCT coalesce(group_id, user_id)) AS extra_accounts,
    count(DISTINCT coalesce(group_id, user_id)) AS active_people
FROM {counted_events}
JOIN {report_weeks} USING (week_start)
LEFT JOIN {duplicate_account_groups} USING (user_id)
GROUP BY branch_id, week_start
