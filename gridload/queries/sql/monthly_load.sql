WITH stored AS (
    FROM {{early initial_usage}} WHERE error_code IS NULL
), parents AS (
    SELECT energy_account_id FROM {{early initial_accounts}} WHERE error_code IS NULL
    UNION SELECT energy_account_id FROM {{daily_accounts}} WHERE error_code IS NULL
), written AS (
    FROM {{storable_usage}} u
    WHERE error_code IS NULL AND updated_at IS NOT NULL AND energy_account_id IN (FROM parents)
      AND (updated_at, usage_id)
        > (SELECT coalesce(max((updated_at, usage_id)), (to_timestamp(0), '')) FROM stored WHERE updated_at IS NOT NULL)
      AND NOT EXISTS (
          FROM stored s
          WHERE s.energy_account_id = u.energy_account_id AND s.billing_month = u.billing_month AND s.usage_id <> u.usage_id
      )
    QUALIFY row_number() OVER (PARTITION BY energy_account_id, billing_month ORDER BY updated_at, usage_id) = 1
)
SELECT usage_id, energy_account_id, billing_month, kwh_usage, peak_demand_kw, coalesce(read_type, 'ACTUAL') AS read_type,
       usage_quality_status, coalesce(is_correction, false)::INT AS is_correction,
       calc_total_billed::DECIMAL(10,2) AS total_billed, updated_at AS source_updated_at, action
FROM (
    SELECT *, CASE WHEN usage_id IN (SELECT usage_id FROM stored) THEN 'UPDATED' ELSE 'INSERTED' END AS action FROM written
    UNION ALL SELECT *, 'KEPT' FROM stored ANTI JOIN written USING (usage_id)
)
