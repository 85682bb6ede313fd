-- The files that one run archives, but for their paths.
SELECT run_date, branch_id, kind, archive_key, count(*) OVER (PARTITION BY archive_key) AS matches, records
FROM (
    SELECT run_date, branch_id, unnest(['summary', 'chart', 'progress']) AS kind, unnest(archive_keys) AS archive_key,
        unnest([series_count, summary_cells + 15, progress_rows]) AS records
    FROM {report_sizes} JOIN (SELECT DISTINCT branch_id, archive_keys FROM {delivery_manifest}) USING (branch_id)
)
