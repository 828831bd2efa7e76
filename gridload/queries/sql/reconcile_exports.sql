SELECT *, CASE WHEN source_rows = export_rows AND source_rows = export_keys AND coalesce(abs(source_kwh - export_kwh) <= 1, true)
               THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT 'usage_billing_export' AS export_name, (SELECT count(*) FROM {{bills}}) AS source_rows, count(*) AS export_rows,
           count(DISTINCT usage_id) AS export_keys, (SELECT sum(kwh_usage) FROM {{bills}}) AS source_kwh, sum(kwh_usage) AS export_kwh
    FROM {{usage_billing_export}}
    UNION ALL
    SELECT 'customer_export', (SELECT count(*) FROM {{customers}}), count(*), count(DISTINCT customer_id), NULL, NULL
    FROM {{customer_export}}
    UNION ALL
    SELECT 'account_export', (SELECT count(*) FROM {{accounts}}), count(*), count(DISTINCT energy_account_id), NULL, NULL
    FROM {{account_export}}
)
