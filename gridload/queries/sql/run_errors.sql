SELECT error_id, run_id, place // 50 AS page_number, (place % 50 + 1)::INT AS page_position,
       count(*) OVER (PARTITION BY run_id) AS run_total, source_entity, source_record_id, error_code
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY error_id) - 1 AS place FROM etl_record_error)
