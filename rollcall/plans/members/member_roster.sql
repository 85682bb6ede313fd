SELECT user_id, full_name, email, strftime(joined_date, '%b %y') AS joined, branch_id, branch_name, staff, last_active
FROM {member_details}
LEFT JOIN branches USING (branch_id)
LEFT JOIN (SELECT user_id, max(day) AS last_active FROM {usable_events} GROUP BY ALL) USING (user_id)
