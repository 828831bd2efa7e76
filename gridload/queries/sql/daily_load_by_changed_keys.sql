SELECT energy_account_id, account_status, billing_account_id, premise_id, meter_id, error_code,
       CASE WHEN error_code IS NOT NULL THEN 'REJECTED'
            WHEN energy_account_id IN (SELECT energy_account_id FROM {{early validate_accounts}} WHERE error_code IS NULL)
            THEN 'UPDATED' ELSE 'INSERTED' END AS action
FROM {{judged_account_export}}
WHERE energy_account_id IN (
    SELECT energy_account_id FROM {{changed_account_keys}} UNION SELECT energy_account_id FROM {{reference_change_impact}}
)
