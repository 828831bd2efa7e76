SELECT usage_id, billing_month, rate_plan, total_billed, calc_total_billed, total_billed - calc_total_billed AS variance
FROM {{judged_usage}} WHERE variance NOT BETWEEN -0.05 AND 0.05
