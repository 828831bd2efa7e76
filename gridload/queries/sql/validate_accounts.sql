-- Leaves out: error_message
SELECT energy_account_id, status AS account_status, (status = 'ACTIVE')::INT AS is_active,
       CASE WHEN trim(energy_account_id, spaces) = '' THEN 'ACCT_MISSING_ID'
            WHEN trim(customer_id, spaces) = '' THEN 'ACCT_MISSING_CUST_ID'
            WHEN trim(account_number, spaces) = '' THEN 'ACCT_MISSING_ACCT_NBR'
            WHEN trim(status, spaces) = '' THEN 'ACCT_MISSING_STATUS'
            WHEN status NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED', 'PENDING') THEN 'ACCT_INVALID_STATUS'
            WHEN trim(rate_class, spaces) = '' THEN 'ACCT_MISSING_RATE_CLASS'
       END AS error_code
FROM (SELECT *, CASE account_status WHEN 'CLOSED' THEN 'INACTIVE' ELSE account_status END AS status FROM {{accounts}}),
     {{white_space}} AS white(spaces)
WHERE customer_id IN (SELECT customer_id FROM utility_customer)
