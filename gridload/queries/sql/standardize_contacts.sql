WITH parsed AS (
    SELECT contact_id, customer_id, upper(trim(contact_type, ' ')) AS kind, contact_value AS original,
           lower(trim(contact_value, ' ')) AS email, regexp_replace(contact_value, '[^0-9]', '', 'g') AS digits,
           CASE kind
               WHEN 'EMAIL' THEN CASE WHEN email LIKE '_%@_%._%' AND email NOT LIKE '%@%@%' THEN email END
               WHEN 'PHONE' THEN CASE WHEN length(digits) = 10 THEN '+1' || digits
                                      WHEN length(digits) = 11 AND digits LIKE '1%' THEN '+' || digits END
               ELSE original END AS cleaned
    FROM {{contacts}}
)
SELECT contact_id, customer_id, kind AS contact_type, cleaned AS contact_value,
       CASE WHEN cleaned IS NULL THEN 'VAL-' || kind || '-001' END AS warning_code
FROM parsed
