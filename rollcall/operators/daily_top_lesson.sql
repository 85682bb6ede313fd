SELECT * FROM {counted_events}
QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY lesson_no DESC, track_id) = 1
