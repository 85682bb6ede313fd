WITH daily AS (
    SELECT * FROM {counted_events:-7}, (VALUES ('sent'), ('final')) editions(edition)
    WHERE week_start >= {run_date} - 112
        AND (edition = 'final' OR logged_epoch IS NULL OR logged_epoch < epoch({run_date} - 6))
    QUALIFY row_number() OVER (PARTITION BY edition, user_id, day ORDER BY lesson_no DESC, track_id) = 1
)
SELECT *, final_users - sent_users AS difference
FROM (
    SELECT branch_id, is_total, if(is_total, 'Total participants+staff', track) AS series, week_start,
        count(DISTINCT user_id) FILTER (edition = 'sent') AS sent_users,
        count(DISTINCT user_id) FILTER (edition = 'final') AS final_users
    FROM daily, (VALUES (true), (false)) kinds(is_total)
    WHERE is_total OR track IS NOT NULL
    GROUP BY ALL
)
