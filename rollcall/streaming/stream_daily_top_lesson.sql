SELECT user_id, day AS lesson_date, branch_id, track_id, track, lesson_no,
    max(event_epoch) OVER (PARTITION BY user_id, day) AS last_epoch
FROM {counted_events}
QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY lesson_no DESC, track_id) = 1
