SELECT usage_id, u.energy_account_id, billing_month, kwh_usage, customer_id, account_number, rate_class,
       meter_number, meter_type,
       (SELECT arg_max(billing_account_nbr, (effective_date, billing_account_id)) FROM {{billing_accounts}} b
        WHERE b.energy_account_id = u.energy_account_id) AS billing_account_nbr,
       address_line1, city, state_code
FROM {{bills}} u
JOIN {{accounts}} a ON a.energy_account_id = u.energy_account_id
JOIN {{meters}} m ON m.meter_id = u.meter_id
LEFT JOIN {{premises}} p ON p.premise_id = u.premise_id
