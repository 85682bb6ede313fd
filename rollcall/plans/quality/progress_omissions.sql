WITH causes AS (
    SELECT user_id, d.branch_id, list_filter([
        if(first_name IS NULL, 'first_name', NULL), if(last_name IS NULL, 'last_name', NULL),
        if(email IS NULL, 'email', NULL), if(joined_date IS NULL, 'joined', NULL), if(track IS NULL, 'track', NULL)
    ], lambda cause: cause IS NOT NULL) AS found
    FROM {daily_top_lesson} d JOIN {member_details} USING (user_id)
)
SELECT user_id, branch_id, count(*) AS active_days, count(*) FILTER (len(found) > 0) AS omitted_days,
    arg_max(found, len(found)) AS missing
FROM causes
GROUP BY ALL
HAVING omitted_days > 0
