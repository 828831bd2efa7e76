SELECT billing_month, date_trunc('minute', created_at) AS created_minute, count(*) AS row_count,
       count(DISTINCT energy_account_id) AS distinct_accounts, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM {{bills}} GROUP BY billing_month, created_minute
