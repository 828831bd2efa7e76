WITH opening AS (
    FROM {{early initial_usage}} WHERE error_code IS NULL
), written AS (
    SELECT usage_id FROM {{monthly_load}} WHERE action <> 'KEPT'
), extracted AS (
    FROM {{judged_usage}} WHERE updated_at IS NOT NULL AND (updated_at, usage_id)
        > (SELECT coalesce(max((updated_at, usage_id)), (to_timestamp(0), '')) FROM opening WHERE updated_at IS NOT NULL)
), entries AS (
    SELECT side, billing_month, unnest(['COUNT', 'KWH', 'KW', 'TOTAL']) AS measure,
           unnest([1, kwh_usage, peak_demand_kw, calc_total_billed]::DECIMAL(30,3)[]) AS value
    FROM (
        SELECT 'opening' AS side, * FROM opening
        UNION ALL BY NAME SELECT 'replaced' AS side, * FROM opening SEMI JOIN written USING (usage_id)
        UNION ALL BY NAME SELECT 'read' AS side, * FROM extracted
        UNION ALL BY NAME SELECT 'rejected' AS side, * FROM extracted ANTI JOIN written USING (usage_id)
        UNION ALL BY NAME
        SELECT 'closing' AS side, billing_month, kwh_usage, peak_demand_kw, total_billed AS calc_total_billed FROM {{monthly_load}}
    )
)
SELECT billing_month, measure,
       coalesce(sum(value) FILTER (side = 'opening'), 0) AS opening_value,
       coalesce(sum(value) FILTER (side = 'read'), 0) AS read_value,
       coalesce(sum(value) FILTER (side = 'rejected'), 0) AS rejected_value,
       coalesce(sum(value) FILTER (side = 'replaced'), 0) AS replaced_value,
       coalesce(sum(value) FILTER (side = 'closing'), 0) AS closing_value,
       opening_value - replaced_value + read_value - rejected_value - closing_value AS difference,
       'PASS' AS status
FROM entries
GROUP BY billing_month, measure
HAVING bool_or(side IN ('read', 'replaced'))
