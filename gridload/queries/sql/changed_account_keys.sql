SELECT energy_account_id,
       bool_or(table_name = 'UTILITY_CUSTOMER') AS by_customer, bool_or(table_name = 'CUSTOMER_CONTACT') AS by_contact,
       bool_or(table_name = 'ENERGY_ACCOUNT') AS by_account, bool_or(table_name = 'BILLING_ACCOUNT') AS by_billing,
       bool_or(table_name = 'PREMISE') AS by_premise, bool_or(table_name = 'METER') AS by_meter
FROM (
    SELECT table_name, energy_account_id FROM {{changed_rows}} JOIN {{accounts}} ON via = customer_id
    WHERE table_name IN ('UTILITY_CUSTOMER', 'CUSTOMER_CONTACT')
    UNION ALL SELECT table_name, via FROM {{changed_rows}} WHERE table_name IN ('ENERGY_ACCOUNT', 'BILLING_ACCOUNT', 'PREMISE')
    UNION ALL SELECT table_name, energy_account_id FROM {{changed_rows}} JOIN {{premises}} ON via = premise_id
    WHERE table_name = 'METER'
)
GROUP BY energy_account_id
