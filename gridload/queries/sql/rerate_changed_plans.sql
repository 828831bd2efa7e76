SELECT rate_plan, billing_month, count(*) AS bills, count(DISTINCT energy_account_id) AS accounts,
       sum(total_billed) AS stored_billed, sum(calc_total_billed) AS rerated_billed,
       rerated_billed - stored_billed AS difference
FROM {{judged_usage}}
WHERE error_code IS NULL AND total_billed IS NOT NULL
  AND rate_plan IN (SELECT code FROM {{changed_codes}} WHERE domain = 'RATE_PLAN')
GROUP BY rate_plan, billing_month
