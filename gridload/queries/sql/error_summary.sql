SELECT run_id, source_entity, error_code, count(*) AS records, count(*) FILTER (turn = 1) AS new_records,
       count(*) FILTER (turn > 1) AS recurring_records
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_entity, error_code, source_record_id ORDER BY run_id) AS turn
    FROM (SELECT DISTINCT run_id, source_entity, error_code, source_record_id FROM etl_record_error)
    WHERE source_record_id <> 'UNKNOWN'
)
GROUP BY run_id, source_entity, error_code
