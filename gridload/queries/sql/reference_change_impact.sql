SELECT energy_account_id, domain, code
FROM (
    SELECT energy_account_id, 'ACCT_STATUS' AS domain, account_status AS code FROM {{accounts}}
    UNION SELECT energy_account_id, 'ACCT_STATUS', c.account_status FROM {{accounts}} JOIN {{customers}} c USING (customer_id)
    UNION SELECT energy_account_id, 'CUST_TYPE', customer_type FROM {{accounts}} JOIN {{customers}} USING (customer_id)
    UNION SELECT energy_account_id, 'RATE_PLAN', rate_plan FROM {{accounts}} JOIN {{bills}} USING (energy_account_id)
)
SEMI JOIN {{changed_codes}} USING (domain, code)
