-- Leaves out: description
SELECT check_id, CASE WHEN n = 0 THEN 'PASS' WHEN check_id IN ('V-DV-006', 'V-DV-008') THEN 'WARN' ELSE 'FAIL' END AS status,
       n AS offending_rows
FROM (
    SELECT check_id, count(*) FILTER (applies AND list_bool_or([trim(coalesce(f, ''), spaces) = '' FOR f IN fields])) AS n
    FROM (
        SELECT 'V-MF-001', [first_name, last_name, account_status], true FROM {{customers}}
        UNION ALL SELECT 'V-MF-002', [rate_class, account_number], true FROM {{accounts}}
        UNION ALL SELECT 'V-MF-003', [kwh_usage::VARCHAR, rate_plan, billing_month], true FROM {{bills}}
        UNION ALL SELECT 'V-MF-004', [billing_account_nbr, billing_cycle], true FROM {{billing_accounts}}
        UNION ALL SELECT 'V-DV-004', [full_name_normalized], true FROM {{account_export}}
        UNION ALL SELECT 'V-DV-006', [email_address], true FROM {{account_export}}
        UNION ALL SELECT 'V-DV-007', [premise_id], account_status = 'ACTIVE' FROM {{account_export}}
        UNION ALL SELECT 'V-DV-008', [meter_id], premise_id IS NOT NULL FROM {{account_export}}
        UNION ALL SELECT 'V-DV-009', [billing_account_nbr], account_status = 'ACTIVE' FROM {{account_export}}
        UNION ALL SELECT 'V-DV-010', [full_address], address_line1 IS NOT NULL FROM {{account_export}}
    ) AS candidates(check_id, fields, applies), {{white_space}} AS white(spaces)
    GROUP BY check_id
)
