-- Each latest row as one row per column, with the value as JSON text.
SELECT table_name, id, updated_at, cell.key AS change, cell.value::VARCHAR AS value
FROM (
    SELECT 'utility_customer' AS table_name, customer_id AS id, updated_at, to_json(r) AS content FROM {{customers}} r
    UNION ALL SELECT 'customer_contact', contact_id, updated_at, to_json(r) FROM {{contacts}} r
    UNION ALL SELECT 'energy_account', energy_account_id, updated_at, to_json(r) FROM {{accounts}} r
    UNION ALL SELECT 'billing_account', billing_account_id, updated_at, to_json(r) FROM {{billing_accounts}} r
    UNION ALL SELECT 'premise', premise_id, updated_at, to_json(r) FROM {{premises}} r
    UNION ALL SELECT 'meter', meter_id, updated_at, to_json(r) FROM {{meters}} r
    UNION ALL SELECT 'monthly_usage', usage_id, updated_at, to_json(r) FROM {{bills}} r
) latest,
LATERAL (SELECT key, value FROM json_each(latest.content)) cell
WHERE cell.key NOT IN ('created_at', 'updated_at', 'date_of_birth', 'ssn_last4', 'tax_id')
