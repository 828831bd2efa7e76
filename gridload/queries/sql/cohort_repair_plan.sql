SELECT *, disposition <> 'DELETE' AND count(*) OVER (PARTITION BY energy_account_id, disposition = 'DELETE') > 1 AS duplicate_left
FROM (
    SELECT usage_id, energy_account_id, kwh_usage, total_billed,
           CASE WHEN energy_account_id IN (SELECT energy_account_id FROM {{hash_cohort}}) THEN 'KEEP'
                WHEN kwh_usage <= 0 OR bill_end_date < bill_start_date THEN 'PROTECTED' ELSE 'DELETE' END AS disposition
    FROM {{bills}} WHERE billing_month = '2026-05'
)
