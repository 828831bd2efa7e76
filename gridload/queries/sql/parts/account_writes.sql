-- The rows that one load of the valid account export writes to its four tables.
WITH valid AS (FROM {{judged_account_export}}, {{white_space}} AS white(spaces) WHERE error_code IS NULL)
SELECT 'ACCOUNT' AS entity, energy_account_id AS record_id, customer_id AS parent_id,
       coalesce(service_type, 'ELECTRIC') AS detail, is_active, record_effective_ts
FROM valid
UNION ALL
SELECT 'BILLING', billing_account_id, energy_account_id, coalesce(payment_method, 'PAPER_BILL'), 1, record_effective_ts
FROM valid WHERE trim(billing_account_id, spaces) <> ''
UNION ALL
SELECT 'PREMISE', premise_id, energy_account_id, full_address, 1, record_effective_ts
FROM valid WHERE trim(premise_id, spaces) <> ''
UNION ALL
SELECT 'METER', meter_id, premise_id, coalesce(meter_type, 'ANALOG'), 1, record_effective_ts
FROM valid WHERE trim(meter_id, spaces) <> '' AND trim(premise_id, spaces) <> ''
