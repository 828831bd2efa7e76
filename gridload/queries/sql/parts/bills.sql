FROM monthly_usage QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY updated_at DESC NULLS LAST) = 1
