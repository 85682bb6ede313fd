-- Every row of the log with its UTC day and week, both null if its time cannot be real.
SELECT *, day - dayofweek(day)::INT AS week_start
FROM (
    SELECT *,
        CASE WHEN event_epoch BETWEEN 1 AND 2147483647 THEN DATE '1970-01-01' + (event_epoch // 86400)::INT END AS day
    FROM activity
)
