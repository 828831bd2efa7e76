-- Leaves out: size_bytes
SELECT table_name, count(*) AS row_count, min(created_at) AS first_created_at, max(updated_at) AS last_updated_at
FROM (
    SELECT 'utility_customer' AS table_name, created_at, updated_at FROM utility_customer
    UNION ALL SELECT 'customer_contact', created_at, updated_at FROM customer_contact
    UNION ALL SELECT 'energy_account', created_at, updated_at FROM energy_account
    UNION ALL SELECT 'billing_account', created_at, updated_at FROM billing_account
    UNION ALL SELECT 'premise', created_at, updated_at FROM premise
    UNION ALL SELECT 'meter', created_at, updated_at FROM meter
    UNION ALL SELECT 'monthly_usage', created_at, updated_at FROM monthly_usage
    UNION ALL SELECT 'code_value', created_at, updated_at FROM code_value
)
GROUP BY table_name
