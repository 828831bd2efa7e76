SELECT entity, record_id, error_code, CASE error_code WHEN 'VAL-FLAG-001' THEN 'DEFAULT' ELSE 'REJECT' END AS action
FROM (
    SELECT 'CUSTOMER' AS entity, customer_id AS record_id, unnest([
        if(trim(customer_id, spaces) = '', 'VAL-CUST-001', NULL),
        if(trim(first_name, spaces) = '', 'VAL-CUST-002', NULL),
        if(trim(last_name, spaces) = '', 'VAL-CUST-003', NULL),
        if(customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL'), 'VAL-CUST-005', NULL),
        if(deleted_flag NOT IN ('Y', 'y', 'N', 'n'), 'VAL-FLAG-001', NULL)
    ]) AS error_code
    FROM {{customers}}, {{white_space}} AS white(spaces)
    UNION ALL
    SELECT 'ACCOUNT', energy_account_id, unnest([
        if(trim(energy_account_id, spaces) = '', 'VAL-EA-001', NULL),
        if(trim(account_number, spaces) = '', 'VAL-EA-002', NULL),
        if(coalesce(service_type, '') NOT IN ('ELECTRIC', 'GAS', 'SOLAR'), 'VAL-EA-004', NULL),
        if(trim(rate_class, spaces) = '', 'VAL-EA-005', NULL),
        if(deleted_flag NOT IN ('Y', 'y', 'N', 'n'), 'VAL-FLAG-001', NULL)
    ])
    FROM {{accounts}}, {{white_space}} AS white(spaces)
    UNION ALL
    SELECT 'CODE', code_value_id::VARCHAR, unnest([
        if(trim(domain, spaces) = '', 'VAL-CODE-002', NULL),
        if(trim(code, spaces) = '', 'VAL-CODE-003', NULL),
        if(trim(code_label, spaces) = '', 'VAL-CODE-004', NULL)
    ])
    FROM code_value, {{white_space}} AS white(spaces)
    UNION ALL
    SELECT entity, record_id, error_code FROM {{translate_codes}}
)
WHERE error_code IS NOT NULL
