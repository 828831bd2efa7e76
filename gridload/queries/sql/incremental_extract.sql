SELECT dataset, record_id, change_ts
FROM (
    SELECT 'DAILY' AS job_type, 'CUSTOMER_EXPORT' AS dataset, customer_id AS record_id, record_effective_ts AS change_ts
    FROM {{customer_export}}
    UNION ALL SELECT 'DAILY', 'CUSTOMER_ACCOUNT_EXPORT', energy_account_id, record_effective_ts FROM {{account_export}}
    UNION ALL SELECT 'MONTHLY', 'MONTHLY_USAGE_EXPORT', usage_id, updated_at FROM {{bills}}
)
JOIN {{current_watermarks}} ON watermark_name = job_type || '/' || dataset
WHERE change_ts > cursor_ts OR (change_ts = cursor_ts AND record_id > cursor_id)
