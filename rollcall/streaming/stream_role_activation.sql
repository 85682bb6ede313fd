SELECT g.*, min(event_epoch) AS first_epoch, count(DISTINCT day) AS active_days
FROM (
    SELECT DISTINCT user_id, role_id, modified_epoch FROM role_assignments
    WHERE user_id IS NOT NULL AND role_id IS NOT NULL AND modified_epoch > 0 AND modified_epoch < epoch({run_date} + 1)
) g
LEFT JOIN {usable_events} e
    ON e.user_id = g.user_id AND event_epoch >= modified_epoch AND event_epoch < modified_epoch + 604800
GROUP BY ALL
