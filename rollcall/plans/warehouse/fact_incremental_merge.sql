SELECT user_id, day AS lesson_date, branch_id, track_id, lesson_no,
    min(load_no) OVER (PARTITION BY user_id, day) AS inserted_in, load_no AS changed_in
FROM (
    SELECT *,
        CASE WHEN logged_epoch >= epoch(DATE '2024-06-13') THEN 4 WHEN logged_epoch >= epoch(DATE '2024-06-01') THEN 3
            WHEN logged_epoch >= epoch(DATE '2024-05-01') THEN 2 ELSE 1 END AS load_no
    FROM {counted_events}
)
QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY lesson_no DESC, track_id, load_no) = 1
