SELECT premise_id, printf('MTR-D1R-REPAIR-%04d', place) AS meter_id, printf('M-D1R-REPAIR-%05d', place) AS meter_number,
       'AMI' AS meter_type, DATE '2026-06-01' AS install_date, true AS is_active, replaces_meter_id
FROM (
    SELECT premise_id, max(meter_id) AS replaces_meter_id, row_number() OVER (ORDER BY premise_id) AS place
    FROM {{unpaired_meters}} WHERE finding = 'MISSING_REPLACEMENT' GROUP BY premise_id
)
