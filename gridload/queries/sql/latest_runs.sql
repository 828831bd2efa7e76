SELECT job_type, run_id, status, start_time, end_time,
       records_read, records_inserted, records_updated, records_skipped, records_rejected, error_summary
FROM etl_job_run WHERE run_id IN (SELECT max(run_id) FROM etl_job_run GROUP BY job_type)
