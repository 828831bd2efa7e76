SELECT recon_id, run_id, newest.job_type, entity_name, recon_metric, source_value, target_value, variance, status
FROM etl_reconciliation JOIN {{score_variance}} USING (recon_id)
JOIN (SELECT job_type, max(run_id) AS run_id FROM etl_job_run WHERE status = 'COMPLETED' GROUP BY job_type) newest USING (run_id)
