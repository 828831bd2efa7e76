SELECT billing_month, measure, coalesce(source.amount, 0)::DECIMAL(38,3) AS source_value,
       coalesce(target.amount, 0)::DECIMAL(38,3) AS target_value, source_value - target_value AS difference,
       (coalesce(target_rows, 0) * CASE WHEN measure = 'COUNT' THEN 0 WHEN measure LIKE 'KW%' THEN 0.001 ELSE 0.01 END)
           ::DECIMAL(38,3) AS allowed,
       CASE WHEN abs(difference) > allowed THEN 'FAIL' ELSE 'PASS' END AS status
FROM (
    SELECT billing_month, unnest(['COUNT', 'KWH', 'KW', 'FIXED', 'ENERGY', 'DEMAND', 'TAX', 'TOTAL']) AS measure
    FROM (SELECT billing_month FROM {{month_measures}} UNION SELECT billing_month FROM {{early month_measures}})
)
LEFT JOIN {{month_measures}} source USING (billing_month, measure)
LEFT JOIN {{early month_measures}} target USING (billing_month, measure)
LEFT JOIN (SELECT billing_month, amount::BIGINT AS target_rows FROM {{early month_measures}} WHERE measure = 'COUNT')
    USING (billing_month)
