SELECT energy_account_id, billing_month, customer_id
FROM (
    SELECT energy_account_id, customer_id, strftime(first_day, '%Y-%m') AS billing_month
    FROM {{accounts}} JOIN range(DATE '2025-06-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months(first_day)
        ON first_day >= open_date
    WHERE account_status = 'ACTIVE'
) ANTI JOIN {{bills}} USING (energy_account_id, billing_month)
