WITH records AS (
    SELECT table_name, id, count(former.id) = 0 AS is_new,
           list(change) FILTER (today.value IS DISTINCT FROM former.value) AS differing
    FROM {{cells}} today LEFT JOIN {{early cells}} former USING (table_name, id, change)
    WHERE today.updated_at >= TIMESTAMPTZ '2026-05-15 00:00:00+00'
    GROUP BY table_name, id
)
SELECT table_name, change, count(*) AS records
FROM (
    SELECT table_name, unnest(CASE WHEN is_new THEN ['NEW'] ELSE coalesce(differing, ['NOTHING']) END) AS change
    FROM records
)
GROUP BY table_name, change
