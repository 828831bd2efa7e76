-- Leaves out: description
WITH plans AS (SELECT *, try_cast(attributes AS JSON) AS doc FROM code_value WHERE domain = 'RATE_PLAN')
SELECT check_id, CASE WHEN n = 0 THEN 'PASS' WHEN check_id BETWEEN 'V-MV-005' AND 'V-MV-007' THEN 'WARN' ELSE 'FAIL' END AS status,
       n AS offending_rows
FROM (
    SELECT 'PS-002', count(*) FROM plans WHERE attributes IS NULL
    UNION ALL SELECT 'PS-003', count(*) FROM plans WHERE regexp_matches(code_label, '(?s)^[{]|".*:')
    UNION ALL SELECT 'PS-004', count(*) FROM plans
    WHERE is_active AND NOT coalesce(list_has_all(json_keys(doc), ['fixed', 'energy', 'tax']), false)
    UNION ALL SELECT 'PS-005', count(*) FROM {{rate_plan_params}} WHERE fixed_rate + energy_rate_per_kwh + tax_rate IS NULL
    UNION ALL SELECT 'V-MV-005', count(*) FROM {{judged_usage}} WHERE fixed_rate IS NULL
    UNION ALL SELECT 'V-MV-006', count(*) FROM {{judged_usage}} WHERE energy_rate_per_kwh IS NULL
    UNION ALL SELECT 'V-MV-007', count(*) FROM {{judged_usage}} WHERE tax_rate IS NULL
    UNION ALL SELECT 'V-MV-008', count(*) FROM {{judged_usage}}
    WHERE least(fixed_rate, energy_rate_per_kwh, demand_rate_per_kw, tax_rate) < 0
) AS counts(check_id, n)
