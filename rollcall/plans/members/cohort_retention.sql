WITH observed AS (
    SELECT user_id, date_trunc('month', joined_date)::DATE AS cohort_month, k::INT AS week_no,
        joined_date + 7 * k::INT AS opens
    FROM {member_details}, range(({run_date} - DATE '2023-09-03') // 7 + 1) weeks(k)
    WHERE joined_date >= DATE '2023-09-03' AND opens + 6 <= {run_date}
)
SELECT cohort_month, strftime(cohort_month, '%b %y') AS cohort, week_no, count(DISTINCT o.user_id) AS observed_users,
    count(DISTINCT e.user_id) AS active_users, active_users / observed_users AS retention
FROM observed o
LEFT JOIN {usable_events} e ON e.user_id = o.user_id AND day BETWEEN opens AND opens + 6
GROUP BY cohort_month, week_no
