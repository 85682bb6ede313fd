-- The offered tracks that each user opened before the recommendations' cutoff, and from it on.
SELECT DISTINCT user_id, track_id, day < {run_date:-73} AS is_history
FROM {usable_events}
JOIN tracks USING (track_id)
WHERE category NOT IN (0, 8) AND track_type NOT IN (0, 3) AND track_id <> 14
