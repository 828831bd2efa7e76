-- Leaves out: description
SELECT check_id, if(n = 0, 'PASS', 'FAIL') AS status, n AS offending_rows
FROM (
    SELECT 'V-TS-001', count(*) FROM {{customers}} WHERE updated_at < created_at
    UNION ALL SELECT 'V-TS-002', count(*) FROM {{bills}} WHERE updated_at < created_at
    UNION ALL SELECT 'V-TS-003', count(*) FROM {{customers}} WHERE updated_at IS NULL
    UNION ALL SELECT 'V-DV-011', count(*)
    FROM {{account_export}} e JOIN {{accounts}} a USING (energy_account_id) JOIN {{customers}} c ON c.customer_id = e.customer_id
    WHERE record_effective_ts < a.updated_at OR record_effective_ts < c.updated_at
    UNION ALL SELECT 'DC-08-VIEW', count(*) FROM {{account_export}} e JOIN {{accounts}} a USING (energy_account_id)
    WHERE e.account_status = 'ACTIVE' AND a.account_status = 'INACTIVE' AND a.close_date = DATE '2026-06-01'
) AS counts(check_id, n)
