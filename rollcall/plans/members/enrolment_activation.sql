WITH usable AS {usable_events},
starts AS (
    SELECT m.user_id, branch_id, date_trunc('month', joined_date)::DATE AS cohort_month,
        min(event_epoch - joined_epoch) AS wait, min(day) AS start_day
    FROM {member_details} m
    LEFT JOIN usable e ON e.user_id = m.user_id AND event_epoch >= joined_epoch
    WHERE joined_date BETWEEN DATE '2023-09-03' AND {run_date}
    GROUP BY ALL
),
returners AS (SELECT user_id FROM starts JOIN usable USING (user_id) WHERE day - start_day BETWEEN 1 AND 14)
SELECT branch_id, cohort_month, count(*) AS joined_users, count(wait) AS started_users,
    count(*) FILTER (wait < 604800) AS started_in_week, count(*) FILTER (user_id IN (FROM returners)) AS returned_users,
    median(wait) AS median_wait
FROM starts
GROUP BY branch_id, cohort_month
