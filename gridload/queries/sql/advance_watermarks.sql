WITH moved AS (
    SELECT 'DAILY' AS job_type, table_name, max(updated_at) AS last_extracted_ts,
           arg_max(id, (updated_at, id)) AS last_max_source_id, count(*) AS record_count, true AS advanced
    FROM {{changed_rows}} GROUP BY table_name
)
FROM moved
UNION ALL
SELECT job_type, table_name, last_extracted_ts, last_max_source_id, record_count, false
FROM etl_watermark ANTI JOIN moved USING (job_type, table_name)
