-- Leaves out: description
SELECT check_id, if(n BETWEEN low AND coalesce(high, n), 'PASS', 'FAIL') AS status,
       CASE WHEN n < low THEN low - n WHEN n > high THEN n - high ELSE 0 END AS offending_rows, n AS actual_rows
FROM (
    SELECT 'V-RC-001', count(*), 10000, NULL FROM {{customers}}
    UNION ALL SELECT 'V-RC-002', count(*), 10000, NULL FROM {{contacts}}
    UNION ALL SELECT 'V-RC-003', count(*), 10000, NULL FROM {{accounts}}
    UNION ALL SELECT 'V-RC-004', count(*), 10000, NULL FROM {{billing_accounts}}
    UNION ALL SELECT 'V-RC-005', count(*), 10000, NULL FROM {{premises}}
    UNION ALL SELECT 'V-RC-006', count(*), 10000, NULL FROM {{meters}}
    UNION ALL SELECT 'V-RC-007', count(*), 25000, NULL FROM {{bills}}
    UNION ALL SELECT 'V-RC-008', count(*), 43, NULL FROM code_value
    UNION ALL SELECT 'V-RC-009', count(*), 9, 9 FROM code_value WHERE domain = 'RATE_PLAN'
    UNION ALL SELECT 'DC-07a', count(*), 10, 100 FROM {{meters}} WHERE NOT is_active AND removal_date = DATE '2026-06-01'
) AS counts(check_id, n, low, high)
