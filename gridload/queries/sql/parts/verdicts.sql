SELECT 'CUSTOMER' AS entity, 'VW_DAILY_CUSTOMER_EXPORT' AS source_entity, customer_id AS record_id, error_code,
       'CUSTOMER_ID=' || customer_id AS payload
FROM {{judged_customers}}
UNION ALL
SELECT 'ACCOUNT', 'VW_DAILY_CUSTOMER_ACCOUNT_EXPORT', energy_account_id, error_code, 'ENERGY_ACCOUNT_ID=' || energy_account_id
FROM {{validate_accounts}}
UNION ALL
SELECT 'USAGE', 'VW_MONTHLY_USAGE_BILLING_EXPORT', usage_id, error_code, 'USAGE_ID=' || usage_id || ' EA=' || energy_account_id
FROM {{judged_usage}}
