SELECT user_id, branch_id, day AS last_active, day + 21 AS alert_date,
    lead(day) OVER (PARTITION BY user_id ORDER BY day) AS returned_date
FROM (SELECT DISTINCT user_id, day FROM {usable_events})
JOIN members USING (user_id)
QUALIFY alert_date <= {run_date} AND (returned_date IS NULL OR returned_date > alert_date)
