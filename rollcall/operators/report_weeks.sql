SELECT (row_number() OVER (ORDER BY week_start) - 1)::INT AS week_idx, week_start,
    strftime(week_start, '%d/%m/%Y') || '-' || strftime(week_start + 6, '%d/%m/%Y') AS week_label
FROM (SELECT {run_date} - back::INT AS week_start FROM range(106) days(back))
WHERE dayofweek(week_start) = 0
