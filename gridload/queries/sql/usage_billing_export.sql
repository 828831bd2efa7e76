SELECT usage_id, energy_account_id, premise_id, meter_id, billing_month, bill_start_date, bill_end_date, billing_days,
       kwh_usage, kwh_effective, peak_demand_kw, prev_meter_reading, curr_meter_reading, read_type, rate_plan,
       fixed_rate, energy_rate_per_kwh, demand_rate_per_kw, tax_rate,
       calc_fixed_charge, calc_energy_charge, calc_demand_charge, calc_subtotal, calc_tax_amount, calc_total_billed,
       usage_quality_status, is_correction, correction_reason, created_at, updated_at
FROM {{judged_usage}}
