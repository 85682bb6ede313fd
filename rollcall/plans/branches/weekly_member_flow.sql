WITH attended AS (
    SELECT DISTINCT branch_id, user_id, week_start, min(week_start) OVER (PARTITION BY user_id) AS first_week
    FROM {branch_events}
),
attended_before AS (SELECT branch_id, user_id, week_start + 7 AS week_start, true AS came_before FROM attended)
SELECT branch_id, week_start, count(first_week) AS active_users,
    count(*) FILTER (first_week = week_start) AS new_users, count(first_week) FILTER (came_before) AS retained_users,
    count(*) FILTER (first_week < week_start AND came_before IS NULL) AS returned_users,
    count(*) FILTER (first_week IS NULL) AS lapsed_users
FROM attended FULL JOIN attended_before USING (branch_id, user_id, week_start)
WHERE week_start <= {run_date}
GROUP BY ALL
