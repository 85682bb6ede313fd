-- Athens is two hours ahead of UTC, and three from 2024-03-31 01:00 UTC.
WITH local_days AS (
    SELECT DISTINCT branch_id, user_id,
        DATE '1970-01-01' + ((event_epoch + if(event_epoch >= 1711846800, 10800, 7200)) // 86400)::INT AS local_day
    FROM {countable_events}
    WHERE day IS NOT NULL
)
SELECT branch_id, week_start,
    count(DISTINCT user_id) FILTER (local_day BETWEEN week_start AND week_start + 6) AS active_users,
    count(*) FILTER (local_day BETWEEN week_start AND week_start + 6) AS member_days
FROM local_days, {report_weeks}
WHERE local_day BETWEEN {run_date} - 105 AND {run_date}
GROUP BY ALL
