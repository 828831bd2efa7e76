SELECT billing_month, count(*) AS row_count, count(error_code) AS rejects, count(*) FILTER (is_correction) AS corrections,
       coalesce(sum(kwh_usage), 0) AS total_kwh, coalesce(sum(total_billed), 0) AS stored_billed,
       coalesce(sum(calc_total_billed) FILTER (error_code IS NULL), 0) AS accepted_billed
FROM {{judged_usage}} GROUP BY billing_month
