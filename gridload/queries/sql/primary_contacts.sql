SELECT customer_id, contact_type, contact_id, contact_value, is_verified, updated_at
FROM {{contacts}}
WHERE contact_type IN ('EMAIL', 'PHONE') AND is_primary AND coalesce(end_date >= DATE '2026-06-01', true)
QUALIFY row_number() OVER (PARTITION BY customer_id, contact_type ORDER BY effective_date DESC, contact_id DESC) = 1
