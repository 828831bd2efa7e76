-- Leaves out: description
WITH checks AS (
    SELECT check_id, status, offending_rows FROM {{check_row_counts}}
    UNION ALL FROM {{check_duplicate_keys}}
    UNION ALL FROM {{check_required}}
    UNION ALL FROM {{check_code_domains}}
    UNION ALL FROM {{check_usage_ranges}}
    UNION ALL FROM {{check_formats}}
    UNION ALL FROM {{check_cardinality}}
    UNION ALL FROM {{check_timestamps}}
    UNION ALL FROM {{check_rate_plans}}
    UNION ALL FROM {{check_charge_identities}}
    UNION ALL FROM {{check_relationships}}
    UNION ALL SELECT 'V-CR-005', if(count(*) = 0, 'PASS', 'WARN'), count(*) FROM {{bill_variance}}
    UNION ALL SELECT 'MON-008', if(count(*) = 0, 'PASS', 'WARN'), count(*) FROM {{check_estimated_share}} WHERE status = 'WARN'
)
SELECT check_id, status, offending_rows, row_number() OVER (ORDER BY section, check_id)::INT AS report_position
FROM (
    SELECT *, list_position(['FAIL', 'WARN', 'PASS'], status) AS section FROM checks
    UNION ALL
    SELECT 'TALLY-' || name, 'SUMMARY', (SELECT count(*) FROM checks WHERE status = name), 4
    FROM (VALUES ('FAIL'), ('WARN'), ('PASS')) AS statuses(name)
    UNION ALL SELECT 'TALLY-OVERALL', if(bool_or(status = 'FAIL'), 'FAIL', 'PASS'), NULL, 4 FROM checks
)
