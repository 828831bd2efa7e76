WITH cells AS (
    SELECT 'utility_customer' AS table_name, * FROM (UNPIVOT (
        SELECT customer_id AS record_id, COLUMNS(*)::TEXT FROM {{judged_customers}}) ON COLUMNS(* EXCLUDE record_id))
    UNION ALL SELECT 'customer_contact', * FROM (UNPIVOT (
        SELECT contact_id AS record_id, COLUMNS(*)::TEXT FROM {{contacts}}) ON COLUMNS(* EXCLUDE record_id))
    UNION ALL SELECT 'energy_account', * FROM (UNPIVOT (
        SELECT energy_account_id AS record_id, COLUMNS(*)::TEXT FROM {{accounts}}) ON COLUMNS(* EXCLUDE record_id))
    UNION ALL SELECT 'billing_account', * FROM (UNPIVOT (
        SELECT billing_account_id AS record_id, COLUMNS(*)::TEXT FROM {{billing_accounts}}) ON COLUMNS(* EXCLUDE record_id))
    UNION ALL SELECT 'premise', * FROM (UNPIVOT (
        SELECT premise_id AS record_id, COLUMNS(*)::TEXT,
               trim(concat_ws(', ', address_line1, address_line2, city, state_code) || ' ' || zip_code, ' ') AS full_address
        FROM {{premises}}) ON COLUMNS(* EXCLUDE record_id))
    UNION ALL SELECT 'meter', * FROM (UNPIVOT (
        SELECT meter_id AS record_id, COLUMNS(*)::TEXT FROM {{meters}}) ON COLUMNS(* EXCLUDE record_id))
    UNION ALL SELECT 'monthly_usage', * FROM (UNPIVOT (
        SELECT usage_id AS record_id, COLUMNS(*)::TEXT FROM {{bills}}) ON COLUMNS(* EXCLUDE record_id))
    UNION ALL SELECT 'code_value', * FROM (UNPIVOT (
        SELECT code_value_id::TEXT AS record_id, COLUMNS(*)::TEXT FROM code_value) ON COLUMNS(* EXCLUDE record_id))
)
SELECT table_name, record_id, name AS column_name,
       CASE WHEN name = 'state_code' THEN 2 WHEN name = 'billing_days' THEN 3 WHEN name = 'display_order' THEN 5
            WHEN name = 'billing_month' THEN 7 WHEN name = 'domain' THEN 50
            WHEN name = 'full_name_normalized' THEN 300 WHEN name = 'full_address' THEN 600
            WHEN name ~ 'preferred_language|billing_cycle|zip_code|read_type' THEN 10
            WHEN name ~ 'name_suffix|(customer|contact|(energy|billing)_account|premise|meter)_id' THEN 20
            WHEN name ~ 'usage_id|code|.*_type|account_status|.*_number|.*_nbr|rate_(class|plan)|payment_method' THEN 30
            WHEN name ~ '.*_name|city|county|manufacturer|model|(cust_type|acct_status)_label' THEN 100
            WHEN name ~ 'address_line.|correction_reason' THEN 200
            WHEN name ~ 'contact_value|code_label|description' THEN 500 END AS max_length,
       length(if(name IN ('billing_days', 'display_order'), replace(value, '-', ''), value))::INT AS actual_length
FROM cells
WHERE actual_length > max_length
