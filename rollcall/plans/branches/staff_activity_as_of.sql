SELECT e.branch_id, week_start, count(DISTINCT e.user_id) AS active_users,
    count(DISTINCT e.user_id) FILTER (staff = 'Yes') AS staff_now,
    count(DISTINCT e.user_id) FILTER (h.is_staff) AS staff_then, count(*) FILTER (h.is_staff) AS staff_then_events
FROM {branch_events} e
JOIN {member_details} m ON m.user_id = e.user_id
ASOF LEFT JOIN {role_history} h ON h.user_id = e.user_id AND e.event_epoch >= h.valid_from
GROUP BY ALL
