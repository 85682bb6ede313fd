SELECT * FROM {report_sizes:-7}
UNION ALL
SELECT * FROM {report_sizes}
