WITH opened AS (SELECT DISTINCT user_id, track_id, lesson_no FROM {lesson_events})
SELECT track_id, lesson_no, opened_users, count(*) FILTER (reach >= lesson_no) AS reached_users,
    reached_users - opened_users AS skipped_users, count(*) FILTER (reach = lesson_no) AS stopped_users,
    reached_users / count(*) AS reach_rate
FROM (SELECT track_id, lesson_no, count(*) AS opened_users FROM opened GROUP BY ALL)
JOIN (SELECT track_id, user_id, max(lesson_no) AS reach FROM opened GROUP BY ALL) USING (track_id)
GROUP BY track_id, lesson_no, opened_users
