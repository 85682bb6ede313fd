SELECT *, active_7 / active_28 AS stickiness
FROM (
    SELECT branch_id, day + age::INT AS as_of, count(DISTINCT user_id) FILTER (age < 1) AS active_1,
        count(DISTINCT user_id) FILTER (age < 7) AS active_7, count(DISTINCT user_id) AS active_28
    FROM (SELECT DISTINCT branch_id, user_id, day FROM {branch_events}), range(28) ages(age)
    GROUP BY ALL
)
WHERE as_of <= {run_date}
