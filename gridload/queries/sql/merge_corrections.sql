WITH sides AS (
    SELECT *, coalesce(is_correction, false) AS is_change FROM monthly_usage
    QUALIFY row_number() OVER (
        PARTITION BY energy_account_id, billing_month, is_change ORDER BY updated_at DESC NULLS LAST, usage_id DESC
    ) = 1
)
SELECT energy_account_id, billing_month, usage_id, kwh_usage, total_billed, updated_at AS source_updated_at,
       (is_change AND count(*) OVER bill = 2)::INT AS correction_flag,
       CASE WHEN count(*) OVER bill = 1 THEN if(is_change, 'INSERTED', 'KEPT') ELSE if(is_change, 'UPDATED', 'SKIPPED') END AS action
FROM sides
WINDOW bill AS (PARTITION BY energy_account_id, billing_month)
QUALIFY row_number() OVER (PARTITION BY energy_account_id, billing_month ORDER BY updated_at DESC NULLS LAST, is_change) = 1
