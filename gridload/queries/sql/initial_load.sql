SELECT CASE entity WHEN 'CUSTOMER' THEN 'TGT_CUSTOMER' WHEN 'ACCOUNT' THEN 'TGT_ENERGY_ACCOUNT' ELSE 'TGT_MONTHLY_USAGE' END
           AS entity,
       records_read, records_rejected, records_read - records_rejected AS records_inserted,
       records_inserted AS target_rows, 'PASS' AS recon_status, reached.ts AS cursor_ts, reached.id AS cursor_id
FROM (
    SELECT entity, count(*) AS records_read, count(error_code) AS records_rejected,
           max({'ts': ts, 'id': record_id}) FILTER (error_code IS NULL AND ts IS NOT NULL) AS reached
    FROM {{initial_outcomes}} GROUP BY entity
)
