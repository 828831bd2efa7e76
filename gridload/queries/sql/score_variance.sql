WITH scaled AS (
    SELECT *, source_value - target_value AS gap,
           (abs(gap)::DECIMAL(30,6) * 1000000)::HUGEINT AS gap_units,
           (abs(source_value)::DECIMAL(30,6) * 1000000)::HUGEINT AS source_units,
           sign(source_value) * ((2000000 * gap_units + source_units) // nullif(2 * source_units, 0)) AS millionths
    FROM etl_reconciliation
)
SELECT recon_id, gap::DECIMAL(21,6) AS variance,
       (coalesce(millionths, 0)::DECIMAL(30,0) * 0.0001)::DECIMAL(30,4) AS variance_pct,
       CASE WHEN gap IS NOT NULL AND variance_pct > tolerance_pct THEN 'FAIL' ELSE 'PASS' END AS status
FROM scaled
