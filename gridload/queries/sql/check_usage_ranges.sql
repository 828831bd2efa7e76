-- Leaves out: description
SELECT check_id, if(n = 0, 'PASS', 'FAIL') AS status, n AS offending_rows
FROM (
    SELECT 'V-UQ-001', count(*) FROM {{bills}} WHERE kwh_usage < 0
    UNION ALL SELECT 'V-UQ-002', count(*) FROM {{bills}} WHERE peak_demand_kw < 0
    UNION ALL SELECT 'V-UQ-003', count(*) FROM {{bills}} WHERE curr_meter_reading < prev_meter_reading
    UNION ALL SELECT 'V-UQ-004', count(*) FROM {{bills}} WHERE bill_end_date < bill_start_date
    UNION ALL SELECT 'V-UQ-005', count(*) FROM {{bills}} WHERE billing_days < 1 OR billing_days > 45
    UNION ALL SELECT 'V-UQ-006', count(*) FROM {{bills}} WHERE total_billed < 0
    UNION ALL SELECT 'V-UQ-007', count(*) FROM {{bills}} WHERE least(fixed_charge, energy_charge, demand_charge, tax_amount) < 0
) AS counts(check_id, n)
