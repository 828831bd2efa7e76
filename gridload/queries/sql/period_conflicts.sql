WITH periods AS (
    SELECT 'BILLING' AS entity, billing_account_id AS record_id, energy_account_id AS parent_id,
           effective_date AS first_day, end_date AS last_day
    FROM {{billing_accounts}}
    UNION ALL SELECT 'PREMISE', premise_id, energy_account_id, effective_date, end_date FROM {{premises}}
    UNION ALL SELECT 'METER', meter_id, premise_id, install_date, removal_date - 1 FROM {{meters}}
    UNION ALL SELECT 'USAGE', usage_id, meter_id, bill_start_date, bill_end_date FROM {{bills}}
)
SELECT p.entity, p.record_id, p.parent_id, p.first_day, p.last_day, CASE
    WHEN p.last_day < p.first_day THEN 'NO_DAYS'
    WHEN bool_or(o.first_day = p.first_day) THEN 'SAME_START'
    WHEN bool_or(o.first_day < p.first_day AND (o.last_day IS NULL OR o.last_day >= p.first_day)) THEN 'OVERLAP'
    WHEN max(o.last_day) < p.first_day - 1 THEN 'GAP' END AS finding
FROM periods p
LEFT JOIN (FROM periods WHERE last_day IS NULL OR last_day >= first_day) o
    ON o.entity = p.entity AND o.parent_id = p.parent_id AND o.record_id <> p.record_id AND o.first_day <= p.first_day
GROUP BY p.entity, p.record_id, p.parent_id, p.first_day, p.last_day
HAVING finding IS NOT NULL
