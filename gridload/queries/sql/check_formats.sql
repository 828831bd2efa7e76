-- Leaves out: description
SELECT check_id, if(n = 0, 'PASS', 'FAIL') AS status, n AS offending_rows
FROM (
    SELECT 'V-CV-005', count(*) FROM {{premises}} WHERE length(state_code) <> 2
    UNION ALL SELECT 'V-MV-003', count(*) FROM {{bills}} WHERE NOT regexp_full_match(billing_month, '[0-9]{4}-[0-9]{2}')
    UNION ALL SELECT 'MON-006', count(*) FROM {{bills}} WHERE length(usage_id) > 30
    UNION ALL SELECT 'VR-PHONE-001', count(*) FROM {{standardize_contacts}} WHERE warning_code = 'VAL-PHONE-001'
) AS counts(check_id, n)
