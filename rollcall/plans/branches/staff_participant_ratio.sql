SELECT *, participant_users / nullif(staff_users, 0) AS participants_per_staff,
    participant_users > 0 AND staff_users = 0 AS unstaffed
FROM (
    SELECT e.branch_id, w.week_start,
        count(DISTINCT user_id) FILTER (e.week_start = w.week_start AND staff = 'Yes') AS staff_users,
        count(DISTINCT user_id) FILTER (e.week_start = w.week_start AND staff = 'No') AS participant_users
    FROM {counted_events} e JOIN {member_details} USING (user_id), {report_weeks} w
    GROUP BY ALL
)
