SELECT usage_id, energy_account_id, billing_month, kwh_usage, usage_quality_status, calc_total_billed AS total_billed,
       updated_at AS source_updated_at
FROM {{usage_versions}} WHERE error_code IS NULL
QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY updated_at DESC NULLS LAST) = 1
