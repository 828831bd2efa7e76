SELECT entity, record_id, parent_id, detail, is_active,
       CASE WHEN entity IN ('BILLING', 'PREMISE') THEN min(load_date) OVER record END AS effective_date,
       record_effective_ts AS source_updated_at, run::BIGINT AS etl_run_id
FROM (
    SELECT *, 1 AS run, DATE '2026-05-15' AS load_date FROM {{early account_writes}}
    UNION ALL SELECT *, 2, DATE '2026-06-01' FROM {{account_writes}}
)
WINDOW record AS (PARTITION BY entity, record_id)
QUALIFY run = max(run) OVER record
