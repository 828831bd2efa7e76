-- Leaves out: usage_ids, accounts, meters
SELECT billing_month, count(*) AS row_count FROM monthly_usage GROUP BY ROLLUP (billing_month)
