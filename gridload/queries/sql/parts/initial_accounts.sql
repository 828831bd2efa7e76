WITH parented AS (
    SELECT * REPLACE (coalesce(error_code, CASE
        WHEN customer_id NOT IN (SELECT customer_id FROM {{initial_customers}} WHERE error_code IS NULL) THEN 'NO_PARENT'
    END) AS error_code)
    FROM {{judged_account_export}}
), numbered AS (
    SELECT * REPLACE (coalesce(error_code, CASE
        WHEN row_number() OVER (PARTITION BY account_number, error_code ORDER BY record_effective_ts, energy_account_id) > 1
        THEN 'DUPLICATE_KEY'
    END) AS error_code)
    FROM parented
)
SELECT * REPLACE (coalesce(error_code, CASE
    WHEN meter_number IS NOT NULL
     AND row_number() OVER (PARTITION BY meter_number, error_code ORDER BY record_effective_ts, energy_account_id) > 1
    THEN 'DUPLICATE_METER'
END) AS error_code)
FROM numbered
