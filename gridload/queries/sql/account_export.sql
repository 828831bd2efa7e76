SELECT a.energy_account_id, a.customer_id, account_number, a.account_status, service_type, rate_class, open_date, close_date,
       first_name, last_name, middle_name, name_suffix, full_name_normalized, customer_type, preferred_language,
       customer_status, email_address, email_verified, phone_number,
       b.billing_account_id, billing_account_nbr, billing_cycle, payment_method, auto_pay_enrolled, paperless_enrolled,
       p.premise_id, address_line1, address_line2, city, state_code, zip_code, county, geo_latitude, geo_longitude,
       premise_type,
       trim(concat_ws(', ', address_line1, address_line2, city) || ', ' || state_code || ' ' || zip_code, ' ') AS full_address,
       m.meter_id, meter_number, meter_type, install_date,
       (SELECT code_label FROM code_value WHERE domain = 'ACCT_STATUS' AND code = a.account_status) AS acct_status_label,
       cust_type_label,
       greatest(c.record_effective_ts, coalesce(a.updated_at, to_timestamp(0)), coalesce(b.updated_at, to_timestamp(0)),
                coalesce(p.updated_at, to_timestamp(0)), coalesce(m.updated_at, to_timestamp(0))) AS record_effective_ts
FROM {{accounts}} a
JOIN {{customer_export}} c ON c.customer_id = a.customer_id
JOIN {{current_service_rows}} picks ON picks.energy_account_id = a.energy_account_id
LEFT JOIN {{billing_accounts}} b ON b.billing_account_id = picks.billing_account_id
LEFT JOIN {{premises}} p ON p.premise_id = picks.premise_id
LEFT JOIN {{meters}} m ON m.meter_id = picks.meter_id
