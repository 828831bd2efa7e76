SELECT 'V-RI-001' AS check_id, contact_id AS record_id, customer_id AS parent_id
FROM {{contacts}} ANTI JOIN utility_customer USING (customer_id)
UNION ALL SELECT 'V-RI-002', energy_account_id, customer_id FROM {{accounts}} ANTI JOIN utility_customer USING (customer_id)
UNION ALL SELECT 'V-RI-003', billing_account_id, energy_account_id
FROM {{billing_accounts}} ANTI JOIN energy_account USING (energy_account_id)
UNION ALL SELECT 'V-RI-004', premise_id, energy_account_id FROM {{premises}} ANTI JOIN energy_account USING (energy_account_id)
UNION ALL SELECT 'V-RI-005', meter_id, premise_id FROM {{meters}} ANTI JOIN premise USING (premise_id)
UNION ALL SELECT 'V-RI-006', usage_id, energy_account_id FROM {{bills}} ANTI JOIN energy_account USING (energy_account_id)
