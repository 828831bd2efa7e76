SELECT domain, code, code_label, coalesce(display_order, 0) AS display_order, coalesce(is_active, true)::INT AS is_active,
       'LOADED' AS action
FROM code_value
UNION ALL
SELECT domain, code, code, 0, 0, 'INSERTED'
FROM (
    (SELECT 'ACCT_STATUS' AS domain, account_status AS code FROM utility_customer
     UNION SELECT 'ACCT_STATUS', account_status FROM energy_account
     UNION SELECT 'CUST_TYPE', customer_type FROM utility_customer
     UNION SELECT 'RATE_CLASS', rate_class FROM energy_account
     UNION SELECT 'RATE_PLAN', rate_plan FROM monthly_usage)
    EXCEPT SELECT domain, code FROM code_value
), {{white_space}} AS white(spaces)
WHERE trim(code, spaces) <> ''
