WITH judged AS (
    SELECT stored.*, last_day, CASE WHEN is_current = 0 THEN 'SUPERSEDED' WHEN last_day < DATE '2026-06-01' THEN 'ENDED'
                                    WHEN is_on IS NOT TRUE THEN 'DEACTIVATED' END AS own_reason
    FROM {{retire_superseded}} stored JOIN (
        SELECT 'BILLING' AS entity, billing_account_id AS record_id, end_date AS last_day, true AS is_on FROM {{billing_accounts}}
        UNION ALL SELECT 'PREMISE', premise_id, end_date, true FROM {{premises}}
        UNION ALL SELECT 'METER', meter_id, removal_date, is_active FROM {{meters}}
    ) USING (entity, record_id)
), closed AS (
    SELECT *, coalesce(own_reason, CASE WHEN entity = 'METER' AND parent_id IN (
        SELECT record_id FROM judged WHERE entity = 'PREMISE' AND own_reason IS NOT NULL
    ) THEN 'PREMISE_CLOSED' END) AS close_reason
    FROM judged
)
SELECT entity, record_id, parent_id, (close_reason IS NULL)::INT AS is_current,
       CASE WHEN close_reason = 'ENDED' THEN last_day WHEN close_reason IS NOT NULL THEN DATE '2026-06-01' END AS end_date,
       close_reason
FROM closed
