SELECT usage_id, concat_ws(',',
           if(known IS NULL, 'VAL-FK-001', NULL),
           if(NOT regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])'), 'VAL-USAGE-001', NULL),
           if(bill_end_date <= bill_start_date, 'VAL-USAGE-003', NULL),
           if(billing_days < 1 OR billing_days > 31, 'VAL-USAGE-004', NULL),
           if(kwh_usage < 0, 'VAL-USAGE-005', NULL),
           if(peak_demand_kw < 0, 'VAL-USAGE-006', NULL),
           if(trim(rate_plan, spaces) = '', 'VAL-USAGE-007', NULL),
           if(energy_charge < 0, 'VAL-USAGE-008', NULL),
           if(tax_amount < 0, 'VAL-USAGE-009', NULL),
           if(total_billed < 0, 'VAL-USAGE-010', NULL),
           if(abs(total_billed - (subtotal_charge + tax_amount)) > 0.01, 'VAL-USAGE-011', NULL),
           if(read_type NOT IN ('ACTUAL', 'ESTIMATED'), 'VAL-USAGE-012', NULL)
       ) AS violations,
       CASE violations WHEN '' THEN 'PASS' WHEN 'VAL-USAGE-011' THEN 'WARN' ELSE 'REJECT' END AS outcome
FROM {{bills}} LEFT JOIN (SELECT premise_id AS known FROM {{premises}}) ON known = premise_id,
     {{white_space}} AS white(spaces)
