-- Leaves out: baseline_kwh, estimated_kwh
WITH usable AS (
    FROM {{bills}}
    WHERE read_type = 'ACTUAL' AND kwh_usage > 0 AND regexp_full_match(billing_month, '2025-(0[6-9]|1[0-2])|2026-0[1-5]')
)
SELECT usage_id, premise_id, kwh_usage AS actual_kwh
FROM usable
WHERE billing_month = '2026-05'
  AND premise_id IN (SELECT premise_id FROM usable WHERE billing_month < '2026-05' GROUP BY premise_id HAVING count(*) >= 3)
