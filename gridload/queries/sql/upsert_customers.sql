WITH writes AS (
    SELECT *, CASE WHEN updated_at >= TIMESTAMPTZ '2026-05-15 00:00:00+00' THEN 2 ELSE 1 END AS run,
           [TIMESTAMPTZ '2026-05-15 02:00:00+00', TIMESTAMPTZ '2026-06-02 02:00:00+00'][run] AS load_ts
    FROM {{customer_versions}}
    QUALIFY row_number() OVER (PARTITION BY customer_id, run ORDER BY updated_at DESC NULLS LAST) = 1 AND error_code IS NULL
)
SELECT customer_id, first_name, last_name, middle_name, name_suffix, full_name_normalized, customer_type,
       cust_type_label AS customer_type_label, coalesce(preferred_language, 'EN') AS preferred_language, account_status,
       acct_status_label AS account_status_label, (account_status <> 'INACTIVE')::INT AS is_active,
       writes.updated_at AS source_updated_at, run::BIGINT AS etl_run_id, min(load_ts) OVER customer AS created_at,
       load_ts AS updated_at,
       CASE WHEN run = 1 THEN 'KEPT' WHEN count(*) OVER customer = 2 THEN 'UPDATED' ELSE 'INSERTED' END AS action
FROM writes
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY run = max(run) OVER customer
