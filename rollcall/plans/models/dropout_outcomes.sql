-- The columns of the dropout model that are observed rather than learned.
SELECT user_id, (min(age) FILTER (age > 0))::INT AS idle_days, count(*) FILTER (age BETWEEN -27 AND 0) = 0 AS dropped
FROM (SELECT user_id, {run_date:-31} - day AS age FROM {usable_events} JOIN members USING (user_id))
GROUP BY ALL
HAVING idle_days <= 28
