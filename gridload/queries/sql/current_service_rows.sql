WITH billing AS (
    SELECT energy_account_id, arg_max(billing_account_id, (effective_date, billing_account_id)) AS billing_account_id,
           arg_max(billing_account_id, (effective_date, billing_account_id)) FILTER (effective_date <= DATE '2026-06-01')
               AS started_billing_account_id
    FROM {{billing_accounts}} WHERE coalesce(end_date >= DATE '2026-06-01', true) GROUP BY energy_account_id
), place AS (
    SELECT energy_account_id, arg_max(premise_id, (effective_date, premise_id)) AS premise_id
    FROM {{premises}} WHERE coalesce(end_date >= DATE '2026-06-01', true) GROUP BY energy_account_id
), device AS (
    SELECT premise_id, arg_max(meter_id, (install_date, meter_id)) AS meter_id
    FROM {{meters}} WHERE is_active AND coalesce(removal_date >= DATE '2026-06-01', true) GROUP BY premise_id
)
SELECT energy_account_id, billing_account_id, started_billing_account_id, premise_id, meter_id
FROM {{accounts}} LEFT JOIN billing USING (energy_account_id) LEFT JOIN place USING (energy_account_id)
LEFT JOIN device USING (premise_id)
