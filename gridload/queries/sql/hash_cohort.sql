SELECT energy_account_id, ('0x' || md5(energy_account_id || ':cohort')[:15])::BIGINT % 9999991 AS cohort_rank,
       energy_account_id IN (SELECT energy_account_id FROM {{bills}} WHERE billing_month = '2026-05') AS already_billed
FROM (SELECT DISTINCT energy_account_id FROM {{active_service_points}})
ORDER BY cohort_rank, energy_account_id LIMIT 932
