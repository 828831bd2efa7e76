SELECT usage_id, coalesce(u.total_billed, try_cast(calc_total_billed AS DECIMAL(10,2))) AS total_billed,
       coalesce(u.total_billed IS NULL AND abs(calc_total_billed) < 100000000, false) AS was_filled,
       CASE WHEN has_plan THEN format('{{"fixed":{},"energy":{},"demand":{},"tax":{}}}',
           coalesce(fixed_rate::VARCHAR, 'null'), coalesce(energy_rate_per_kwh::VARCHAR, 'null'),
           coalesce(demand_rate_per_kw::VARCHAR, 'null'), coalesce(tax_rate::VARCHAR, 'null')) END AS rate_attributes
FROM {{judged_usage}} u
