WITH daily AS (
    SELECT * FROM {countable_events}
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY lesson_no DESC, track_id) = 1
),
seen AS (
    SELECT * FROM (SELECT {run_date} - 7 * back::INT AS run_date FROM range(27) runs(back))
    JOIN daily ON day BETWEEN run_date - 105 AND run_date
),
totals AS (
    SELECT run_date, branch_id, count(DISTINCT user_id) AS active_users,
        count(DISTINCT (user_id, track)) FILTER (track IS NOT NULL) AS member_tracks
    FROM seen GROUP BY ALL
),
weekly AS (
    SELECT run_date, branch_id, 14 - (run_date - week_start) // 7 AS x, count(DISTINCT user_id) AS y
    FROM seen GROUP BY ALL
)
SELECT run_date, branch_id, active_users, member_tracks, sum(coalesce(y, 0))::BIGINT AS member_weeks,
    round(regr_slope(coalesce(y, 0), x), 6) AS slope
FROM (SELECT * FROM totals, range(15) weeks(x))
LEFT JOIN weekly USING (run_date, branch_id, x)
GROUP BY ALL
