SELECT usage_id AS source_usage_id, updated_at AS source_updated_at,
       coalesce(upper(trim(read_type, ' ')), 'ACTUAL') AS read_type, lower(trim(rate_plan, ' ')) AS plan_code,
       billing_days::BIGINT AS billing_days, kwh_usage::DECIMAL(18,6) AS kwh_usage,
       (CASE WHEN abs(peak_demand_kw) % 0.02 = 0.005 THEN trunc(peak_demand_kw, 2) ELSE round(peak_demand_kw, 2) END)
           ::DECIMAL(10,2) AS peak_demand_kw,
       coalesce(is_correction, false)::INT AS correction_flag
FROM monthly_usage
