-- Every usage row, rated and with its verdict.
SELECT u.*, fixed_rate, energy_rate_per_kwh, demand_rate_per_kw, tax_rate,
       p.rate_plan IS NOT NULL AS has_plan,
       coalesce(kwh_adjusted, kwh_usage) AS kwh_effective,
       CASE WHEN read_type = 'ESTIMATED' THEN 'ESTIMATED' WHEN is_correction THEN 'CORRECTED' ELSE 'ACTUAL' END
           AS usage_quality_status,
       fixed_rate::DECIMAL(20,2) AS calc_fixed_charge,
       round(kwh_usage::DECIMAL(20,3) * energy_rate_per_kwh, 2)::DECIMAL(20,2) AS calc_energy_charge,
       coalesce(round(peak_demand_kw::DECIMAL(20,3) * demand_rate_per_kw, 2), 0)::DECIMAL(20,2) AS calc_demand_charge,
       (calc_fixed_charge + calc_energy_charge + calc_demand_charge)::DECIMAL(20,2) AS calc_subtotal,
       round(calc_subtotal * tax_rate, 2)::DECIMAL(20,2) AS calc_tax_amount,
       (calc_subtotal + calc_tax_amount)::DECIMAL(20,2) AS calc_total_billed,
       CASE WHEN trim(usage_id, spaces) = '' THEN 'USG_MISSING_ID'
            WHEN trim(energy_account_id, spaces) = '' THEN 'USG_MISSING_EA_ID'
            WHEN trim(meter_id, spaces) = '' THEN 'USG_MISSING_METER_ID'
            WHEN trim(billing_month, spaces) = '' THEN 'USG_MISSING_BILLING_MONTH'
            WHEN bill_end_date < bill_start_date THEN 'USG_BILL_DATE_INVALID'
            WHEN billing_days <= 0 THEN 'USG_INVALID_BILLING_DAYS'
            WHEN kwh_usage < 0 THEN 'USG_NEGATIVE_KWH'
            WHEN peak_demand_kw < 0 THEN 'USG_NEGATIVE_KW'
            WHEN trim(u.rate_plan, spaces) = '' THEN 'USG_MISSING_RATE_PLAN'
            WHEN fixed_rate IS NULL THEN 'USG_MISSING_FIXED_RATE'
            WHEN energy_rate_per_kwh IS NULL THEN 'USG_MISSING_ENERGY_RATE'
            WHEN calc_total_billed IS NULL THEN 'USG_NULL_TOTAL_BILLED'
            WHEN calc_total_billed < 0 THEN 'USG_NEGATIVE_TOTAL_BILLED'
       END AS error_code
FROM monthly_usage u LEFT JOIN {{rate_plan_params}} p ON p.rate_plan = u.rate_plan, {{white_space}} AS white(spaces)
