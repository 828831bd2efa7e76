WITH months AS (
    SELECT meter_id, billing_month, min(prev_meter_reading) AS opening, max(curr_meter_reading) AS closing,
           12 * try_cast(billing_month[1:4] AS INT) + try_cast(billing_month[6:7] AS INT) AS month_number
    FROM {{bills}}, {{white_space}} AS white(spaces)
    WHERE regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND trim(meter_id, spaces) <> ''
      AND prev_meter_reading IS NOT NULL AND curr_meter_reading IS NOT NULL
    GROUP BY meter_id, billing_month
)
SELECT m.meter_id, m.billing_month, former.closing AS last_closing_reading, m.opening AS opening_reading,
       m.opening - former.closing AS gap_units, CASE WHEN gap_units > 0 THEN 'SKIPPED' ELSE 'OVERLAP' END AS finding
FROM months m JOIN months former ON former.meter_id = m.meter_id AND former.month_number = m.month_number - 1
WHERE abs(gap_units) > 0.001
