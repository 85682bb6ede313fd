WITH spans AS (
    SELECT branch_id, day, event_epoch AS arrives, least(
        event_epoch + 900, epoch(day + 1)::BIGINT, lead(event_epoch) OVER (PARTITION BY user_id ORDER BY event_epoch)
    ) AS leaves
    FROM {branch_events}
),
levels AS (
    SELECT branch_id, day, moment, sum(sum(change)) OVER w AS present, lead(moment) OVER w - moment AS seconds
    FROM (SELECT branch_id, day, unnest([arrives, leaves]) AS moment, unnest([1, -1]) AS change FROM spans)
    GROUP BY branch_id, day, moment
    WINDOW w AS (PARTITION BY branch_id, day ORDER BY moment)
)
SELECT branch_id, day AS event_date, max(present)::BIGINT AS peak_users,
    first(moment ORDER BY present DESC, moment) AS peak_epoch, sum(present * seconds)::BIGINT AS present_seconds,
    (sum(seconds) FILTER (present > 0))::BIGINT AS busy_seconds
FROM levels
GROUP BY ALL
