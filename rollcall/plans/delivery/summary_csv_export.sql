WITH summary AS {branch_summary}
SELECT branch_id, 0::BIGINT AS record_no, [''] || list(week_label ORDER BY week_idx) AS cells, true AS has_bom
FROM summary WHERE is_total GROUP BY branch_id
UNION ALL
SELECT branch_id, series_idx + 1, [series] || list(active_users::VARCHAR ORDER BY week_idx), true
FROM summary GROUP BY branch_id, series_idx, series
