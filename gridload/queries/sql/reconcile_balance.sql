SELECT run_id, records_read - (records_inserted + records_updated + records_skipped + records_rejected) AS unaccounted,
       count_gap,
       CASE WHEN unaccounted <> 0 OR count_gap < 0 OR count_gap > records_rejected THEN 'FAIL'
            WHEN count_gap > 0 THEN 'EXPLAINED' ELSE 'PASS' END AS status
FROM etl_job_run
LEFT JOIN (
    SELECT run_id, sum(source_value - target_value) AS count_gap FROM etl_reconciliation WHERE recon_metric = 'COUNT' GROUP BY run_id
) USING (run_id)
