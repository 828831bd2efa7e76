-- The latest rows beyond their table's own cursor, with the id through which each reaches accounts.
SELECT r.*
FROM (
    SELECT 'UTILITY_CUSTOMER' AS table_name, customer_id AS id, updated_at, customer_id AS via FROM {{customers}}
    UNION ALL SELECT 'CUSTOMER_CONTACT', contact_id, updated_at, customer_id FROM {{contacts}}
    UNION ALL SELECT 'ENERGY_ACCOUNT', energy_account_id, updated_at, energy_account_id FROM {{accounts}}
    UNION ALL SELECT 'BILLING_ACCOUNT', billing_account_id, updated_at, energy_account_id FROM {{billing_accounts}}
    UNION ALL SELECT 'PREMISE', premise_id, updated_at, energy_account_id FROM {{premises}}
    UNION ALL SELECT 'METER', meter_id, updated_at, premise_id FROM {{meters}}
) r
LEFT JOIN {{current_watermarks}} w ON w.watermark_name = 'DAILY/' || r.table_name
WHERE r.updated_at IS NOT NULL
  AND (r.updated_at, r.id) > (coalesce(w.cursor_ts, to_timestamp(0)), coalesce(w.cursor_id, ''))
