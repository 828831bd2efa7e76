SELECT usage_id, ('0x' || md5(usage_id || ':sample')[:15])::BIGINT AS hash_value, energy_account_id, billing_month, total_billed
FROM {{bills}} WHERE hash_value % 200 = 0
