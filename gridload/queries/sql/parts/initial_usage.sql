WITH parented AS (
    SELECT * REPLACE (coalesce(error_code, CASE
        WHEN energy_account_id NOT IN (SELECT energy_account_id FROM {{initial_accounts}} WHERE error_code IS NULL)
        THEN 'NO_PARENT'
    END) AS error_code)
    FROM {{storable_usage}}
)
SELECT * REPLACE (coalesce(error_code, CASE
    WHEN row_number() OVER (PARTITION BY energy_account_id, billing_month, error_code
                            ORDER BY updated_at NULLS FIRST, usage_id) > 1 THEN 'DUPLICATE_KEY'
END) AS error_code)
FROM parented
