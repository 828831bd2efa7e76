SELECT e.* REPLACE (v.account_status AS account_status), v.is_active, v.error_code
FROM {{account_export}} e JOIN {{validate_accounts}} v USING (energy_account_id)
