SELECT billing_month, count(*) AS total_rows, count(*) FILTER (valid AND kwh_usage > 0) AS normal_rows,
       count(*) FILTER (kwh_usage = 0) AS zero_kwh_rows, count(*) FILTER (kwh_usage < 0) AS negative_kwh_rows,
       count(*) FILTER (bill_end_date < bill_start_date) AS bad_date_rows,
       count(*) FILTER (is_correction) AS correction_rows, count(*) FILTER (read_type = 'ESTIMATED') AS estimated_rows,
       coalesce(sum(kwh_usage) FILTER (valid), 0) AS valid_kwh, coalesce(sum(total_billed) FILTER (valid), 0) AS valid_billed
FROM (SELECT *, kwh_usage >= 0 AND bill_end_date >= bill_start_date AS valid FROM {{bills}})
GROUP BY billing_month
