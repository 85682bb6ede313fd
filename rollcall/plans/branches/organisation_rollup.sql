SELECT level, CASE level WHEN 'school' THEN 0 WHEN 'type' THEN type_id ELSE branch_id END AS unit_id, is_total,
    if(is_total, 'Total participants+staff', track) AS series, if(whole, -1, w.week_idx) AS week_idx,
    count(DISTINCT user_id) AS active_users, count(*) AS member_days
FROM {daily_top_lesson} LEFT JOIN {report_weeks} w USING (week_start),
    (VALUES ('school'), ('type'), ('branch')) levels(level),
    (VALUES (true), (false)) kinds(is_total),
    (VALUES (true), (false)) spans(whole)
WHERE (is_total OR track IS NOT NULL) AND (whole OR w.week_idx IS NOT NULL)
GROUP BY ALL
