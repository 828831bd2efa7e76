SELECT usage_id,
       CASE WHEN t.usage_id IS NULL THEN CASE WHEN s.error_code IS NULL THEN 'NOT_LOADED' END
            WHEN s.error_code IS NOT NULL THEN 'NOW_INVALID'
            WHEN s.billing_month <> t.billing_month THEN 'MOVED_MONTH'
            WHEN s.kwh_usage <> t.kwh_usage OR s.peak_demand_kw IS DISTINCT FROM t.peak_demand_kw
              OR s.calc_fixed_charge <> t.calc_fixed_charge OR s.calc_energy_charge <> t.calc_energy_charge
              OR s.calc_demand_charge <> t.calc_demand_charge OR s.calc_tax_amount <> t.calc_tax_amount
            THEN 'AMOUNTS_DIFFER'
       END AS finding,
       s.error_code, valid.billing_month AS source_month, t.billing_month AS target_month,
       coalesce(valid.kwh_usage, 0) - coalesce(t.kwh_usage, 0) AS kwh_gap,
       coalesce(valid.calc_total_billed, 0) - coalesce(t.calc_total_billed, 0) AS billed_gap
FROM {{judged_usage}} s
LEFT JOIN (FROM {{judged_usage}} WHERE error_code IS NULL) valid USING (usage_id)
LEFT JOIN (FROM {{early judged_usage}} WHERE error_code IS NULL) t USING (usage_id)
WHERE finding IS NOT NULL
