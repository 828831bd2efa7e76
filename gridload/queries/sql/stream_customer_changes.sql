SELECT customer_id, full_name_normalized, customer_status, email_address, phone_number, record_effective_ts
FROM {{customer_export}}
