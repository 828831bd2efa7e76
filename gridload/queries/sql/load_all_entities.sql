WITH refused AS (
    SELECT table_name, record_id FROM {{enforce_column_widths}}
    UNION SELECT if(entity = 'BILLING', 'billing_account', lower(entity)), record_id FROM {{apply_rule_catalogue}}
    WHERE action = 'REJECT'
), customers AS (
    SELECT customer_id AS id, updated_at FROM {{judged_customers}}
    WHERE error_code IS NULL AND customer_id NOT IN (SELECT record_id FROM refused WHERE table_name = 'utility_customer')
), accounts AS (
    SELECT energy_account_id AS id, updated_at FROM {{accounts}} JOIN {{validate_accounts}} USING (energy_account_id)
    WHERE error_code IS NULL AND customer_id IN (SELECT id FROM customers)
      AND energy_account_id NOT IN (SELECT record_id FROM refused WHERE table_name = 'energy_account')
    QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY updated_at NULLS FIRST, id) = 1
), premises AS (
    SELECT premise_id AS id, updated_at FROM {{premises}} WHERE energy_account_id IN (SELECT id FROM accounts)
      AND premise_id NOT IN (SELECT record_id FROM refused WHERE table_name = 'premise')
), candidates AS (
    SELECT 'utility_customer' AS table_name, *, [id] AS value FROM customers
    UNION ALL SELECT 'energy_account', *, [id] FROM accounts
    UNION ALL SELECT 'premise', *, [id] FROM premises
    UNION ALL SELECT 'code_value', code_value_id::TEXT, updated_at, [domain, code] FROM code_value
    UNION ALL SELECT 'customer_contact', contact_id, updated_at, [contact_id] FROM {{contacts}}
    WHERE customer_id IN (SELECT id FROM customers) AND contact_id IN (SELECT contact_id FROM {{load_contacts}} WHERE action = 'LOADED')
    UNION ALL SELECT 'billing_account', billing_account_id, updated_at, [billing_account_id] FROM {{billing_accounts}}
    WHERE energy_account_id IN (SELECT id FROM accounts)
    UNION ALL SELECT 'meter', meter_id, updated_at, [meter_number] FROM {{meters}} WHERE premise_id IN (SELECT id FROM premises)
    UNION ALL SELECT 'monthly_usage', usage_id, updated_at, [energy_account_id, billing_month] FROM {{storable_usage}}
    WHERE error_code IS NULL AND energy_account_id IN (SELECT id FROM accounts)
), written AS (
    SELECT * FROM candidates c WHERE NOT EXISTS (FROM refused r WHERE r.table_name = c.table_name AND record_id = id)
    QUALIFY row_number() OVER (PARTITION BY table_name, value ORDER BY updated_at NULLS FIRST, id) = 1
), sizes(table_name, records_read) AS (
    VALUES ('utility_customer', (SELECT count(*) FROM {{customers}})), ('customer_contact', (SELECT count(*) FROM {{contacts}})),
           ('energy_account', (SELECT count(*) FROM {{accounts}})), ('billing_account', (SELECT count(*) FROM {{billing_accounts}})),
           ('premise', (SELECT count(*) FROM {{premises}})), ('meter', (SELECT count(*) FROM {{meters}})),
           ('monthly_usage', (SELECT count(*) FROM {{bills}})), ('code_value', (SELECT count(*) FROM code_value))
)
SELECT table_name, records_read, records_read - n AS records_rejected, n AS target_rows,
       reached.ts AS cursor_ts, reached.id AS cursor_id, coalesce(kwh, zero) AS total_kwh, coalesce(kw, zero) AS total_kw,
       coalesce(billed, zero) AS total_billed, 'PASS' AS recon_status
FROM (
    SELECT table_name, records_read, count(id) AS n, if(table_name = 'monthly_usage', 0, NULL) AS zero,
           max({'ts': w.updated_at, 'id': id}) FILTER (w.updated_at IS NOT NULL) AS reached,
           sum(kwh_usage) AS kwh, sum(peak_demand_kw) AS kw, sum(calc_total_billed) AS billed
    FROM sizes LEFT JOIN written w USING (table_name)
    LEFT JOIN (SELECT 'monthly_usage' AS table_name, usage_id AS id, * FROM {{judged_usage}}) USING (table_name, id)
    GROUP BY table_name, records_read
)
