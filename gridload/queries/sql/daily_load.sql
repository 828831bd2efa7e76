SELECT entity, record_id, d.ts AS record_effective_ts,
       CASE WHEN d.error_code IS NOT NULL THEN 'REJECTED' WHEN stored.status IS NULL THEN 'INSERTED' ELSE 'UPDATED' END AS action,
       d.error_code, CASE WHEN d.error_code IS NULL THEN d.status ELSE stored.status END AS target_status
FROM (
    SELECT 'CUSTOMER' AS entity, customer_id AS record_id, record_effective_ts AS ts, error_code, customer_status AS status
    FROM {{daily_customers}}
    UNION ALL SELECT 'ACCOUNT', energy_account_id, record_effective_ts, error_code, account_status FROM {{daily_accounts}}
) d
LEFT JOIN (FROM {{early initial_outcomes}} WHERE error_code IS NULL) stored USING (entity, record_id)
