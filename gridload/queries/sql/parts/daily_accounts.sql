WITH stored AS (
    FROM {{early initial_accounts}} WHERE error_code IS NULL
), parents AS (
    SELECT customer_id FROM {{early initial_customers}} WHERE error_code IS NULL
    UNION SELECT customer_id FROM {{daily_customers}} WHERE error_code IS NULL
), unclaimed AS (
    SELECT e.* REPLACE (coalesce(e.error_code, CASE
        WHEN e.customer_id NOT IN (FROM parents) THEN 'NO_PARENT'
        WHEN EXISTS (FROM stored s WHERE s.account_number = e.account_number AND s.energy_account_id <> e.energy_account_id)
        THEN 'DUPLICATE_KEY'
    END) AS error_code)
    FROM {{judged_account_export}} e
    WHERE (e.record_effective_ts, e.energy_account_id)
        > (SELECT coalesce(max((record_effective_ts, energy_account_id)), (to_timestamp(0), '')) FROM stored)
), numbered AS (
    SELECT e.* REPLACE (coalesce(e.error_code, CASE
        WHEN row_number() OVER (PARTITION BY account_number, error_code ORDER BY record_effective_ts, energy_account_id) > 1
        THEN 'DUPLICATE_KEY'
        WHEN EXISTS (
            FROM stored s, {{white_space}} AS white(spaces)
            WHERE s.meter_number = e.meter_number AND s.meter_id <> e.meter_id
              AND trim(s.meter_id, spaces) <> '' AND trim(s.premise_id, spaces) <> ''
        ) THEN 'DUPLICATE_METER'
    END) AS error_code)
    FROM unclaimed e
)
SELECT * REPLACE (coalesce(error_code, CASE
    WHEN meter_number IS NOT NULL
     AND row_number() OVER (PARTITION BY meter_number, error_code ORDER BY record_effective_ts, energy_account_id) > 1
    THEN 'DUPLICATE_METER'
END) AS error_code)
FROM numbered
