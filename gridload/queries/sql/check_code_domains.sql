-- Leaves out: description
SELECT check_id, if(n = 0, 'PASS', 'FAIL') AS status, n AS offending_rows
FROM (
    SELECT 'V-CV-001', count(*) FROM {{customers}} WHERE account_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED', 'SUSPENDED')
    UNION ALL SELECT 'V-CV-002', count(*) FROM {{customers}} WHERE customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL')
    UNION ALL SELECT 'V-CV-003', count(*) FROM {{bills}} WHERE read_type NOT IN ('ACTUAL', 'ESTIMATED')
    UNION ALL SELECT 'V-CV-004', count(*) FROM {{meters}} WHERE meter_type NOT IN ('ANALOG', 'DIGITAL', 'AMI')
    UNION ALL SELECT 'V-RI-007', count(*) FROM {{bills}}
    WHERE rate_plan NOT IN (SELECT code FROM code_value WHERE domain = 'RATE_PLAN' AND is_active)
    UNION ALL SELECT 'ENT-011', count(*) FROM {{accounts}}
    WHERE rate_class NOT IN (SELECT code FROM code_value WHERE domain = 'RATE_CLASS')
    UNION ALL SELECT 'ENT-012', count(*) FROM {{customers}}
    WHERE account_status NOT IN (SELECT code FROM code_value WHERE domain = 'ACCT_STATUS')
) AS counts(check_id, n)
