SELECT e.source_entity, source_record_id, count(*) AS times_logged, count(DISTINCT run_id) AS run_count,
       arg_max(e.error_code, (error_timestamp, error_id)) AS last_error_code,
       CASE WHEN count(v.record_id) = 0 THEN 'GONE' WHEN count(v.error_code) > 0 THEN 'STILL_INVALID' ELSE 'FIXED' END AS outcome,
       max(v.error_code) AS current_error_code
FROM etl_record_error e LEFT JOIN {{verdicts}} v ON v.source_entity = e.source_entity AND v.record_id = source_record_id
WHERE source_record_id <> 'UNKNOWN'
GROUP BY e.source_entity, source_record_id
