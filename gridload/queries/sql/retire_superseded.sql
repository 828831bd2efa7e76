SELECT t.entity, t.record_id, t.parent_id, (successor.record_id IS NULL)::INT AS is_current,
       CASE WHEN successor.record_id IS NOT NULL THEN DATE '2026-06-01' END AS end_date, successor.record_id AS replaced_by
FROM {{load_account_tables}} t
LEFT JOIN {{load_account_tables}} successor
    ON successor.entity = t.entity AND successor.parent_id = t.parent_id AND successor.etl_run_id > t.etl_run_id
WHERE t.entity <> 'ACCOUNT'
