WITH versions AS (
    SELECT entity, record_id, updated_at, coalesce(deleted_flag = 'Y', false) AS deleted,
           coalesce(updated_at >= TIMESTAMPTZ '2026-05-15 00:00:00+00', false) AS is_change
    FROM (
        SELECT 'CUSTOMER' AS entity, customer_id AS record_id, updated_at, deleted_flag FROM utility_customer
        UNION ALL SELECT 'ACCOUNT', energy_account_id, updated_at, deleted_flag FROM energy_account
    )
    QUALIFY row_number() OVER (PARTITION BY entity, record_id, is_change ORDER BY updated_at DESC NULLS LAST) = 1
), paired AS (
    SELECT entity, record_id, coalesce(old.deleted, false) AS was, coalesce(new.deleted, old.deleted) AS now,
           CASE WHEN was THEN old.updated_at ELSE new.updated_at END AS since
    FROM (FROM versions WHERE NOT is_change) old FULL JOIN (FROM versions WHERE is_change) new USING (entity, record_id)
)
SELECT entity, record_id, (NOT now)::INT AS is_active, CASE WHEN now THEN since END AS deleted_at,
       CASE WHEN now THEN 'SOURCE_DELETED' END AS deletion_reason,
       CASE WHEN now = was THEN 'NONE' WHEN now THEN 'DELETED' ELSE 'REACTIVATED' END AS transition
FROM paired
