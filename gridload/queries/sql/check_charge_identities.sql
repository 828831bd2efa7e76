-- Leaves out: description
WITH charges(suffix, fixed, energy, demand, subtotal, tax, total, demand_rate) AS (
    SELECT '', calc_fixed_charge, calc_energy_charge, calc_demand_charge, calc_subtotal, calc_tax_amount, calc_total_billed,
           demand_rate_per_kw
    FROM {{judged_usage}}
    UNION ALL
    SELECT '-STORED', fixed_charge, energy_charge, demand_charge, subtotal_charge, tax_amount, total_billed, demand_rate_per_kw
    FROM {{judged_usage}}
)
SELECT rule || suffix AS check_id, if(n = 0, 'PASS', 'FAIL') AS status, n AS offending_rows
FROM (
    SELECT suffix, unnest(['V-CR-001', 'V-CR-002', 'V-CR-003', 'V-CR-004']) AS rule, unnest([
        count(*) FILTER (abs(total - (subtotal + tax)) > 0.01),
        count(*) FILTER (abs(subtotal - (fixed + energy + demand)) > 0.01),
        count(*) FILTER (least(fixed, energy, demand, tax, total) < 0),
        count(*) FILTER (demand <> 0 AND demand_rate IS NULL)
    ]) AS n
    FROM charges GROUP BY suffix
)
