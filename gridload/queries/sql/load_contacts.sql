SELECT contact_id, s.customer_id, s.contact_type, coalesce(s.contact_value, c.contact_value) AS contact_value,
       coalesce(is_primary, false)::INT AS is_primary, coalesce(is_verified, false)::INT AS is_verified,
       CASE WHEN s.contact_type NOT IN ('MAILING', 'SERVICE', 'BILLING', 'EMAIL', 'PHONE') THEN 'VAL-CONT-002'
            WHEN parent IS NULL THEN 'VAL-FK-001'
            ELSE warning_code END AS error_code,
       CASE WHEN error_code IN ('VAL-CONT-002', 'VAL-FK-001') THEN 'REJECTED' ELSE 'LOADED' END AS action
FROM {{standardize_contacts}} s JOIN {{contacts}} c USING (contact_id)
LEFT JOIN (SELECT customer_id AS parent FROM {{judged_customers}} WHERE error_code IS NULL) ON parent = s.customer_id
