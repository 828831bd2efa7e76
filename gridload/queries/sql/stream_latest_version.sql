SELECT energy_account_id, billing_month, usage_id, kwh_usage, total_billed, is_correction, updated_at
FROM monthly_usage
QUALIFY row_number() OVER (PARTITION BY energy_account_id, billing_month ORDER BY updated_at DESC NULLS LAST, usage_id DESC) = 1
