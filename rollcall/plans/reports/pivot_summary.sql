PIVOT (
    SELECT branch_id, series_idx, is_total, series, printf('week_%02d', week_idx) AS week, active_users
    FROM {branch_summary}
)
ON week IN (
    'week_00', 'week_01', 'week_02', 'week_03', 'week_04', 'week_05', 'week_06', 'week_07',
    'week_08', 'week_09', 'week_10', 'week_11', 'week_12', 'week_13', 'week_14'
)
USING max(active_users)
