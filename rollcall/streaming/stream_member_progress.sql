SELECT user_id, track_id, min(event_epoch) AS first_epoch, max(event_epoch) AS last_epoch,
    count(DISTINCT week_start) AS active_weeks, max(lesson_no) AS max_lesson,
    first(event_epoch ORDER BY lesson_no DESC, event_epoch) AS reached_epoch,
    first(lesson_no ORDER BY event_epoch DESC, lesson_no DESC) AS last_lesson
FROM {lesson_events}
GROUP BY ALL
