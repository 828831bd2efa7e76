SELECT billing_month, count(*) AS bills, sum(kwh_usage) AS total_kwh, coalesce(sum(total_billed), 0) AS total_billed
FROM {{bills}} GROUP BY billing_month
