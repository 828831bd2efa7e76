SELECT watermark_name, coalesce(last_extracted_ts, to_timestamp(0)) AS cursor_ts, coalesce(last_max_source_id, '') AS cursor_id,
       last_extracted_ts IS NULL AS is_default
FROM (SELECT *, job_type || '/' || table_name AS watermark_name FROM etl_watermark WHERE is_active = 1)
FULL JOIN (
    VALUES ('DAILY/CUSTOMER_EXPORT'), ('DAILY/CUSTOMER_ACCOUNT_EXPORT'), ('MONTHLY/MONTHLY_USAGE_EXPORT'),
           ('INITIAL/CUSTOMER_EXPORT'), ('INITIAL/CUSTOMER_ACCOUNT_EXPORT'), ('INITIAL/MONTHLY_USAGE_EXPORT')
) AS always(watermark_name) USING (watermark_name)
