SELECT entity, count(*) AS records_read, count(error_code) AS records_rejected,
       (((2000000 * records_rejected + records_read) // (2 * records_read)) * 0.0001)::DECIMAL(7,4) AS reject_pct,
       records_rejected > 100 AS over_count, records_rejected * 20 > records_read AS over_pct,
       CASE WHEN over_count OR over_pct THEN 'FAILED' ELSE 'PASSED' END AS status
FROM {{verdicts}} GROUP BY entity
