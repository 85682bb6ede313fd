WITH events AS (
    SELECT e.*, staff, week_start > {run_date} - 14 AS recent
    FROM {countable_events} e JOIN {member_details} USING (user_id)
    WHERE day <= {run_date} AND (staff = 'Yes' OR day >= {run_date} - 105)
),
learners AS (
    SELECT branch_id, track, user_id, staff, max(lesson_no) AS lesson_no, bool_or(recent) AS recent
    FROM events
    WHERE track IS NOT NULL AND user_id IN (SELECT user_id FROM events WHERE recent)
    GROUP BY ALL
)
SELECT p.branch_id, p.track, p.lesson_no, count(DISTINCT p.user_id) AS participants,
    count(DISTINCT s.user_id) AS helpers
FROM learners p
LEFT JOIN learners s
    ON s.branch_id = p.branch_id AND s.track = p.track AND s.lesson_no >= p.lesson_no AND s.staff = 'Yes'
WHERE p.staff = 'No' AND p.recent
GROUP BY ALL
