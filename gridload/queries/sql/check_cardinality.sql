-- Leaves out: description
WITH emails AS (
    FROM {{contacts}} WHERE contact_type = 'EMAIL' AND is_primary AND coalesce(end_date >= DATE '2026-06-01', true)
), devices AS (
    FROM {{meters}} WHERE is_active AND coalesce(removal_date >= DATE '2026-06-01', true)
)
SELECT check_id, if(n = 0, 'PASS', 'FAIL') AS status, n AS offending_rows
FROM (
    SELECT 'V-CC-001', count(*) FROM (SELECT 1 FROM emails GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'V-CC-002', count(*) FROM {{customers}} ANTI JOIN {{contacts}} USING (customer_id)
    UNION ALL SELECT 'ENT-010', count(*)
    FROM {{accounts}} SEMI JOIN utility_customer USING (customer_id) ANTI JOIN emails USING (customer_id)
    WHERE account_status = 'ACTIVE'
    UNION ALL SELECT 'V-MC-001', count(*) FROM (SELECT 1 FROM devices GROUP BY premise_id HAVING count(*) > 1)
    UNION ALL SELECT 'V-MC-002', count(*) FROM {{premises}} ANTI JOIN {{meters}} USING (premise_id) WHERE end_date IS NULL
    UNION ALL SELECT 'INT-02', count(*) FROM {{accounts}} ANTI JOIN {{billing_accounts}} USING (energy_account_id)
) AS counts(check_id, n)
