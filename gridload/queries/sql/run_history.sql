SELECT run_id, place // 20 AS page_number, (place % 20 + 1)::INT AS page_position, job_type, status,
       round((epoch_us(end_time) - epoch_us(start_time))::DECIMAL(24,0) * 0.000001, 2)::DECIMAL(18,2) AS duration_seconds,
       records_read, records_inserted, records_updated, records_skipped, records_rejected
FROM (SELECT *, row_number() OVER (ORDER BY run_id DESC) - 1 AS place FROM etl_job_run)
