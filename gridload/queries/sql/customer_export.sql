SELECT c.customer_id, first_name, last_name, middle_name, name_suffix, full_name_normalized, customer_type,
       cust_type_label, preferred_language, account_status AS customer_status, acct_status_label,
       account_status = 'INACTIVE' AS is_inactive, status_reason,
       email.contact_value AS email_address, email.is_verified AS email_verified, phone.contact_value AS phone_number,
       greatest(coalesce(c.updated_at, to_timestamp(0)), coalesce(email.updated_at, to_timestamp(0)),
                coalesce(phone.updated_at, to_timestamp(0))) AS record_effective_ts,
       c.created_at, c.updated_at
FROM {{judged_customers}} c
LEFT JOIN {{primary_contacts}} email ON email.customer_id = c.customer_id AND email.contact_type = 'EMAIL'
LEFT JOIN {{primary_contacts}} phone ON phone.customer_id = c.customer_id AND phone.contact_type = 'PHONE'
