SELECT 'CUSTOMER' AS entity, count(*) FILTER (account_status <> 'INACTIVE') AS active_count,
       count(*) FILTER (account_status = 'INACTIVE') AS inactive_count
FROM {{judged_customers}} WHERE error_code IS NULL
UNION ALL
SELECT 'ACCOUNT', count(*) FILTER (account_status = 'ACTIVE'), count(*) FILTER (account_status <> 'ACTIVE')
FROM {{validate_accounts}} WHERE error_code IS NULL
