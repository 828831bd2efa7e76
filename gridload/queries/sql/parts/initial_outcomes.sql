SELECT 'CUSTOMER' AS entity, customer_id AS record_id, record_effective_ts AS ts, error_code, customer_status AS status
FROM {{initial_customers}}
UNION ALL SELECT 'ACCOUNT', energy_account_id, record_effective_ts, error_code, account_status FROM {{initial_accounts}}
UNION ALL SELECT 'USAGE', usage_id, updated_at, error_code, NULL FROM {{initial_usage}}
