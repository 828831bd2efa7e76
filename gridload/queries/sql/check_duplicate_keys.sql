-- Leaves out: description
SELECT check_id, if(n = 0, 'PASS', 'FAIL') AS status, n AS offending_rows
FROM (
    SELECT 'V-DK-001', count(*) FROM (SELECT 1 FROM utility_customer GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'V-DK-002', count(*) FROM (SELECT 1 FROM {{accounts}} GROUP BY account_number HAVING count(*) > 1)
    UNION ALL SELECT 'V-DK-003', count(*) FROM (SELECT 1 FROM {{meters}} GROUP BY meter_number HAVING count(*) > 1)
    UNION ALL SELECT 'V-DK-004', count(*) FROM (SELECT 1 FROM {{bills}} GROUP BY energy_account_id, billing_month HAVING count(*) > 1)
    UNION ALL SELECT 'V-DK-005', count(*) FROM (SELECT 1 FROM code_value GROUP BY domain, code HAVING count(*) > 1)
) AS counts(check_id, n)
