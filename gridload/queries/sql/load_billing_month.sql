SELECT usage_id, energy_account_id, calc_total_billed,
       CASE WHEN code IS NOT NULL THEN 'REJECTED'
            WHEN row_number() OVER (PARTITION BY energy_account_id, code ORDER BY updated_at DESC NULLS LAST, usage_id DESC) = 1
            THEN 'LOADED' ELSE 'SKIPPED' END AS action,
       code AS error_code
FROM (
    SELECT *, CASE WHEN usage_grade = 'FAIL_NEG_KWH' THEN 'VAL-USAGE-005'
                   WHEN usage_grade = 'FAIL_NEG_KW' THEN 'VAL-USAGE-006'
                   WHEN usage_grade = 'FAIL_DATE_ORDER' THEN 'VAL-USAGE-003'
                   WHEN calc_total_billed IS NULL THEN 'VAL-USAGE-007'
                   WHEN energy_account_id NOT IN (SELECT energy_account_id FROM energy_account)
                     OR premise_id NOT IN (SELECT premise_id FROM premise)
                     OR meter_id NOT IN (SELECT meter_id FROM meter) THEN 'VAL-FK-001' END AS code
    FROM {{billing_month_export}} JOIN {{grade_usage}} USING (usage_id)
)
