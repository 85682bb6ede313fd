SELECT branch_id, track, len(attended) AS learners,
    list_transform(range(1, 16), lambda k: len(list_filter(attended, lambda weeks: weeks = k))) AS histogram,
    list_avg(attended) AS mean_weeks, list_median(attended) AS median_weeks
FROM (
    SELECT branch_id, track, list(weeks) AS attended
    FROM (
        SELECT branch_id, track, user_id, count(DISTINCT week_start) AS weeks
        FROM {daily_top_lesson} WHERE track IS NOT NULL AND week_start >= {run_date} - 105 GROUP BY ALL
    )
    GROUP BY ALL
)
