FROM billing_account QUALIFY row_number() OVER (PARTITION BY billing_account_id ORDER BY updated_at DESC NULLS LAST) = 1
