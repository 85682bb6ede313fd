WITH runs AS (
    SELECT user_id, min(week_start) AS opens, max(week_start) AS closes, count(*) AS weeks
    FROM (
        SELECT *, week_start - 7 * (row_number() OVER (PARTITION BY user_id ORDER BY week_start))::INT AS run
        FROM (SELECT DISTINCT user_id, week_start FROM {usable_events})
    )
    GROUP BY user_id, run
)
SELECT user_id, sum(weeks)::BIGINT AS active_weeks, count(*) AS streaks, max(weeks) AS longest_streak,
    first(opens ORDER BY weeks DESC, opens) AS longest_start, coalesce(max(pause), 0) AS longest_pause,
    if(max(closes) > {run_date} - 14, arg_max(weeks, closes), 0) AS current_streak
FROM (SELECT *, (opens - lag(closes) OVER (PARTITION BY user_id ORDER BY opens)) // 7 - 1 AS pause FROM runs)
GROUP BY user_id
