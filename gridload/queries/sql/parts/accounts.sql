FROM energy_account QUALIFY row_number() OVER (PARTITION BY energy_account_id ORDER BY updated_at DESC NULLS LAST) = 1
