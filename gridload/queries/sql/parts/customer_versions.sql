-- Every customer row, with its full name, labels and verdict.
SELECT c.*,
       trim(upper(first_name || ' ' || CASE WHEN middle_name IS NULL THEN '' ELSE middle_name || ' ' END || last_name), ' ')
           AS full_name_normalized,
       (SELECT code_label FROM code_value WHERE domain = 'CUST_TYPE' AND code = c.customer_type) AS cust_type_label,
       (SELECT code_label FROM code_value WHERE domain = 'ACCT_STATUS' AND code = c.account_status) AS acct_status_label,
       CASE WHEN trim(customer_id, spaces) = '' THEN 'CUST_MISSING_ID'
            WHEN trim(first_name, spaces) = '' THEN 'CUST_MISSING_FIRSTNAME'
            WHEN trim(last_name, spaces) = '' THEN 'CUST_MISSING_LASTNAME'
            WHEN trim(account_status, spaces) = '' THEN 'CUST_MISSING_STATUS'
            WHEN account_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED') THEN 'CUST_INVALID_STATUS'
            WHEN trim(customer_type, spaces) = '' THEN 'CUST_MISSING_TYPE'
            WHEN customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL') THEN 'CUST_INVALID_TYPE'
       END AS error_code
FROM utility_customer c, {{white_space}} AS white(spaces)
