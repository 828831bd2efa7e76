SELECT energy_account_id, bool_or(kind = 'contact') AS by_contact, bool_or(kind = 'billing') AS by_billing,
       bool_or(kind = 'premise') AS by_premise, bool_or(kind = 'meter') AS by_meter
FROM (
    SELECT 'contact' AS kind, energy_account_id, end_date AS last_day
    FROM {{contacts}} JOIN {{accounts}} USING (customer_id)
    UNION ALL SELECT 'billing', energy_account_id, end_date FROM {{billing_accounts}}
    UNION ALL SELECT 'premise', energy_account_id, end_date FROM {{premises}}
    UNION ALL SELECT 'meter', energy_account_id, removal_date FROM {{meters}} JOIN {{premises}} USING (premise_id)
)
WHERE last_day BETWEEN DATE '2026-05-15' AND DATE '2026-05-31'
GROUP BY energy_account_id
