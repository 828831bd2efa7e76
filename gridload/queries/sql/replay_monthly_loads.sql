WITH runs AS (
    SELECT to_timestamp(epoch(start)) AS run_time
    FROM range(TIMESTAMP '2025-07-01 06:00', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) AS starts(start)
), seen AS (
    SELECT run_time, usage_id, {'ts': updated_at, 'id': usage_id} AS place, error_code, calc_total_billed
    FROM runs JOIN {{usage_versions}} ON updated_at < run_time
    QUALIFY row_number() OVER (PARTITION BY run_time, usage_id ORDER BY updated_at DESC) = 1
), cursors AS (
    SELECT r.run_time,
           greatest(max(place) FILTER (s.run_time < r.run_time), {'ts': to_timestamp(0), 'id': ''}) AS start,
           greatest(max(place), {'ts': to_timestamp(0), 'id': ''}) AS reached
    FROM runs r LEFT JOIN seen s ON s.run_time <= r.run_time AND error_code IS NULL
    GROUP BY r.run_time
), extracted AS (
    SELECT seen.*, row_number() OVER (PARTITION BY usage_id, error_code IS NULL ORDER BY run_time) AS nth
    FROM seen JOIN cursors USING (run_time) WHERE place > start
), states AS (
    SELECT r.run_time, usage_id, arg_max(calc_total_billed, e.run_time) AS total
    FROM runs r JOIN extracted e ON e.run_time <= r.run_time AND error_code IS NULL
    GROUP BY r.run_time, usage_id
)
SELECT run_time, count(usage_id) AS records_read, count(error_code) AS records_rejected,
       count(*) FILTER (error_code IS NULL AND nth = 1) AS records_inserted,
       count(*) FILTER (error_code IS NULL AND nth > 1) AS records_updated,
       (SELECT count(*) FROM states WHERE states.run_time = cursors.run_time) AS target_rows,
       (SELECT coalesce(sum(total), 0) FROM states WHERE states.run_time = cursors.run_time) AS target_billed,
       any_value(reached).ts AS cursor_ts, any_value(reached).id AS cursor_id
FROM cursors LEFT JOIN extracted USING (run_time)
GROUP BY run_time
