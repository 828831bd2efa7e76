WITH earlier AS (
    SELECT entity, record_id, error_code IS NULL AS is_stored FROM {{early initial_outcomes}}
), stored_accounts AS (
    FROM {{early initial_accounts}} WHERE error_code IS NULL
), customers AS (
    FROM {{initial_customers}}
    WHERE customer_id IN (SELECT record_id FROM earlier WHERE entity = 'CUSTOMER' AND NOT is_stored)
), owners AS (
    SELECT record_id FROM earlier WHERE entity = 'CUSTOMER' AND is_stored
    UNION SELECT customer_id FROM customers WHERE error_code IS NULL
), unclaimed AS (
    SELECT * REPLACE (coalesce(error_code, CASE
        WHEN customer_id NOT IN (FROM owners) THEN 'NO_PARENT'
        WHEN account_number IN (SELECT account_number FROM stored_accounts) THEN 'DUPLICATE_KEY'
    END) AS error_code)
    FROM {{judged_account_export}}
    WHERE energy_account_id IN (SELECT record_id FROM earlier WHERE entity = 'ACCOUNT' AND NOT is_stored)
), numbered AS (
    SELECT e.* REPLACE (coalesce(e.error_code, CASE
        WHEN row_number() OVER (PARTITION BY account_number, error_code ORDER BY record_effective_ts, energy_account_id) > 1
        THEN 'DUPLICATE_KEY'
        WHEN EXISTS (
            FROM stored_accounts s, {{white_space}} AS white(spaces)
            WHERE s.meter_number = e.meter_number AND s.meter_id <> e.meter_id
              AND trim(s.meter_id, spaces) <> '' AND trim(s.premise_id, spaces) <> ''
        ) THEN 'DUPLICATE_METER'
    END) AS error_code)
    FROM unclaimed e
), accounts AS (
    SELECT energy_account_id, coalesce(error_code, CASE
        WHEN meter_number IS NOT NULL
         AND row_number() OVER (PARTITION BY meter_number, error_code ORDER BY record_effective_ts, energy_account_id) > 1
        THEN 'DUPLICATE_METER'
    END) AS error_code
    FROM numbered
), billable AS (
    SELECT energy_account_id FROM stored_accounts UNION SELECT energy_account_id FROM accounts WHERE error_code IS NULL
), placed AS (
    SELECT u.* REPLACE (coalesce(u.error_code, CASE
        WHEN u.energy_account_id NOT IN (FROM billable) THEN 'NO_PARENT'
        WHEN EXISTS (
            FROM {{early initial_usage}} s
            WHERE s.error_code IS NULL AND s.energy_account_id = u.energy_account_id AND s.billing_month = u.billing_month
        ) THEN 'DUPLICATE_KEY'
    END) AS error_code)
    FROM {{storable_usage}} u
    WHERE usage_id IN (SELECT record_id FROM earlier WHERE entity = 'USAGE' AND NOT is_stored)
), bills AS (
    SELECT usage_id, coalesce(error_code, CASE
        WHEN row_number() OVER (PARTITION BY energy_account_id, billing_month, error_code
                                ORDER BY updated_at NULLS FIRST, usage_id) > 1 THEN 'DUPLICATE_KEY'
    END) AS error_code
    FROM placed
)
SELECT entity, record_id, CASE WHEN error_code IS NULL THEN 'INSERTED' ELSE 'REJECTED' END AS action, error_code
FROM (
    SELECT 'CUSTOMER' AS entity, customer_id AS record_id, error_code FROM customers
    UNION ALL SELECT 'ACCOUNT', * FROM accounts
    UNION ALL SELECT 'USAGE', * FROM bills
)
