SELECT run_id, recon_id, r.job_type, r.status AS run_status, records_read, records_rejected, error_summary,
       entity_name, recon_metric, source_value, target_value, variance, scored.status AS recon_status
FROM etl_job_run r LEFT JOIN etl_reconciliation USING (run_id) LEFT JOIN {{score_variance}} scored USING (recon_id)
