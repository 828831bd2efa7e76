SELECT billing_month, count(*) AS total_rows, count(*) FILTER (read_type = 'ESTIMATED') AS estimated_rows,
       (((20000 * estimated_rows + total_rows) // (2 * total_rows)) * 0.01)::DECIMAL(5,2) AS estimated_pct,
       if(20 * estimated_rows >= total_rows AND 5 * estimated_rows <= total_rows, 'PASS', 'WARN') AS status
FROM {{bills}} WHERE kwh_usage >= 0 AND bill_end_date >= bill_start_date GROUP BY billing_month
