-- The columns of the progress forecast that are observed rather than learned.
SELECT user_id, track_id, max(lesson_no) FILTER (age > 0) AS current_lesson,
    max(lesson_no::BIGINT) FILTER (age > -28) - current_lesson AS actual_gain
FROM (SELECT *, {run_date:-31} - day AS age FROM {lesson_events})
GROUP BY user_id, track_id
HAVING bool_or(age BETWEEN 1 AND 28)
