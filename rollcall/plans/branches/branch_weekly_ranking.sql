SELECT branch_id, week_start, type_id, active_users, active_users - lag(active_users) OVER b AS week_change,
    avg(active_users) OVER (b ROWS 3 PRECEDING) AS avg_4_weeks,
    active_users / nullif(sum(active_users) OVER (PARTITION BY week_start), 0) AS school_share,
    (rank() OVER (PARTITION BY week_start, type_id ORDER BY active_users DESC))::INT AS type_rank
FROM {weekly_active_users}
JOIN branches USING (branch_id)
WINDOW b AS (PARTITION BY branch_id ORDER BY week_start)
