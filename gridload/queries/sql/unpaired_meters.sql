SELECT meter_id, premise_id, if(is_active, 'NO_REMOVED_METER', 'MISSING_REPLACEMENT') AS finding
FROM {{meters}}
WHERE (NOT is_active AND removal_date = DATE '2026-06-01') OR (is_active AND install_date = DATE '2026-06-01')
QUALIFY count(DISTINCT is_active) OVER (PARTITION BY premise_id) = 1
