WITH delays AS (
    SELECT week_start, min(logged_epoch) AS logged, min(logged_epoch) - event_epoch AS delay
    FROM {dated_events}
    WHERE day IS NOT NULL AND logged_epoch BETWEEN 1 AND 2147483647
    GROUP BY week_start, user_id, track_id, event_epoch, lesson_id
)
SELECT week_start, count(*) AS events, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
    count(*) FILTER (delay > 604800) AS over_week, count(*) FILTER (logged >= epoch(week_start + 7)) AS missed_week,
    min(delay) FILTER (100 * place >= 50 * n) AS delay_p50, min(delay) FILTER (100 * place >= 99 * n) AS delay_p99,
    max(delay) AS max_delay
FROM (
    SELECT *, row_number() OVER (w ORDER BY delay) AS place, count(*) OVER w AS n
    FROM delays WINDOW w AS (PARTITION BY week_start)
)
GROUP BY ALL
