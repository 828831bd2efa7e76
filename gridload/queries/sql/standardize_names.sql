SELECT customer_id, f.titled AS first_name, m.titled AS middle_name, l.titled AS last_name,
       l.titled || ', ' || f.titled AS full_name
FROM {{customers}} c
LEFT JOIN {{title_cased}} f ON f.original = c.first_name
LEFT JOIN {{title_cased}} m ON m.original = c.middle_name
LEFT JOIN {{title_cased}} l ON l.original = c.last_name
