SELECT customer_id, contact_id, contact_value, coalesce(is_primary, false) AS is_primary, effective_date
FROM {{contacts}}
WHERE contact_type = 'MAILING' AND coalesce(end_date >= DATE '2026-06-01', true)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY coalesce(is_primary, false) DESC, effective_date DESC, contact_id DESC
) = 1
