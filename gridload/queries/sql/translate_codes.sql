SELECT entity, record_id, source_code,
       CASE WHEN upper(source_code) IN ('ACT', 'ACTIVE') THEN 'ACTIVE'
            WHEN upper(source_code) IN ('PND', 'PENDING') THEN 'PENDING'
            WHEN upper(source_code) IN ('CLO', 'CLOSED') THEN 'CLOSED'
            WHEN upper(source_code) IN ('INA', 'INACTIVE', 'SUS', 'DIS') THEN 'INACTIVE' END AS canonical_code,
       (canonical_code = 'ACTIVE')::INT AS is_active,
       CASE WHEN canonical_code IS NULL THEN 'VAL-STATUS-002' END AS error_code
FROM (
    SELECT 'CUSTOMER' AS entity, customer_id AS record_id, account_status AS source_code FROM {{customers}}
    UNION ALL SELECT 'ACCOUNT', energy_account_id, account_status FROM {{accounts}}
)
