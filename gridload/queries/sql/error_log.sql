-- Leaves out: step_name, error_message
SELECT 1::BIGINT AS run_id, 'INITIAL_LOAD_JOB' AS job_name, source_entity,
       CASE WHEN length(record_id) > 100 THEN record_id[:97] || '...' ELSE record_id END AS source_record_id, error_code,
       CASE WHEN length(payload) > 2000 THEN payload[:1997] || '...' ELSE payload END AS payload_excerpt, 0 AS is_retryable
FROM {{verdicts}} WHERE error_code IS NOT NULL
