UNPIVOT (
    SELECT billing_month, count(*)::DECIMAL(38,3) AS "COUNT", sum(kwh_usage) AS KWH, sum(peak_demand_kw) AS KW,
           sum(calc_fixed_charge)::DECIMAL(38,3) AS FIXED, sum(calc_energy_charge)::DECIMAL(38,3) AS ENERGY,
           sum(calc_demand_charge)::DECIMAL(38,3) AS DEMAND, sum(calc_tax_amount)::DECIMAL(38,3) AS TAX,
           sum(calc_total_billed)::DECIMAL(38,3) AS TOTAL
    FROM {{judged_usage}} WHERE error_code IS NULL GROUP BY billing_month
) ON "COUNT", KWH, KW, FIXED, ENERGY, DEMAND, TAX, TOTAL INTO NAME measure VALUE amount
