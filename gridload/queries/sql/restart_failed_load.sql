WITH writes AS (
    SELECT 1 AS attempt, entity, record_id, ts FROM {{early initial_outcomes}} WHERE error_code IS NULL AND entity <> 'USAGE'
    UNION ALL SELECT 2, entity, record_id, NULL FROM {{daily_load}} WHERE error_code IS NULL AND entity = 'CUSTOMER'
    UNION ALL SELECT 3, entity, record_id, record_effective_ts FROM {{daily_load}} WHERE error_code IS NULL
)
SELECT attempt, entity, CASE attempt WHEN 2 THEN 'FAILED' ELSE 'COMPLETED' END AS run_status, target_rows,
       reached.ts AS cursor_ts, reached.id AS cursor_id
FROM (
    SELECT attempts.attempt, entity, count(DISTINCT record_id) AS target_rows,
           max({'ts': ts, 'id': record_id}) FILTER (ts IS NOT NULL) AS reached
    FROM (VALUES (1), (2), (3)) AS attempts(attempt) JOIN writes ON writes.attempt <= attempts.attempt
    GROUP BY ALL
)
