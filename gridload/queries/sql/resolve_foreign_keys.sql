SELECT entity, record_id, energy_account_id, account_key, CASE WHEN account_key IS NULL THEN 'VAL-FK-001' END AS error_code
FROM (
    SELECT 'BILLING' AS entity, billing_account_id AS record_id, energy_account_id FROM {{billing_accounts}}
    UNION ALL SELECT 'PREMISE', premise_id, energy_account_id FROM {{premises}}
    UNION ALL SELECT 'USAGE', usage_id, energy_account_id FROM {{bills}}
)
LEFT JOIN (
    SELECT energy_account_id, row_number() OVER (ORDER BY energy_account_id) AS account_key
    FROM {{validate_accounts}} WHERE error_code IS NULL
) USING (energy_account_id)
