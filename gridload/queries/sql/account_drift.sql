WITH paired AS (
    SELECT table_name, record_id, today.cells AS wanted, loaded.cells AS held
    FROM {{loadable_values}} today FULL JOIN {{early loadable_values}} loaded USING (table_name, record_id)
), compared AS (
    SELECT *, [name FOR name IN map_keys(wanted) IF wanted[name] IS DISTINCT FROM held[name]] AS names FROM paired
)
SELECT table_name, record_id,
       CASE WHEN held IS NULL THEN 'MISSING' WHEN wanted IS NULL THEN 'SURPLUS' ELSE 'DIFFERENT' END AS finding,
       CASE WHEN finding = 'DIFFERENT' THEN array_to_string(names, ',') END AS differing_columns
FROM compared WHERE wanted IS NULL OR held IS NULL OR len(names) > 0
