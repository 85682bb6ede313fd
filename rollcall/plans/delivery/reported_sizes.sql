-- The size of the report of each branch that gets one.
SELECT * FROM {report_sizes} WHERE branch_id IN (SELECT branch_id FROM {delivery_manifest})
