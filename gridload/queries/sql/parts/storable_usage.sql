SELECT * REPLACE (coalesce(error_code, CASE
    WHEN length(usage_id) > 30 THEN 'TOO_LONG'
    WHEN greatest(abs(calc_fixed_charge), abs(calc_energy_charge), abs(calc_demand_charge), abs(calc_subtotal),
                  abs(calc_tax_amount), abs(calc_total_billed)) >= 100000000 THEN 'OVERFLOW'
END) AS error_code)
FROM {{judged_usage}}
