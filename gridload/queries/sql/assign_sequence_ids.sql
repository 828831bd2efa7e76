SELECT usage_id, row_number() OVER (ORDER BY load_number, usage_id) AS usage_key,
       printf('K%012d', row_number() OVER (ORDER BY load_number, usage_id)) AS key_text, load_number
FROM (
    SELECT usage_id, min(CASE WHEN updated_at >= TIMESTAMPTZ '2026-05-15 00:00:00+00' THEN 2 ELSE 1 END) AS load_number
    FROM monthly_usage GROUP BY usage_id
)
