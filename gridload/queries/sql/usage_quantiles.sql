-- Leaves out: kwh_p01, kwh_p50, kwh_p99
SELECT rate_plan, billing_month, count(*) AS bills FROM {{bills}} WHERE kwh_usage >= 0 GROUP BY rate_plan, billing_month
