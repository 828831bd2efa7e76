SELECT (place - 1) // 1000 AS page_number, count(*) AS row_count, min(updated_at) AS first_ts, arg_min(usage_id, place) AS first_id,
       max(updated_at) AS last_ts, arg_max(usage_id, place) AS last_id
FROM (SELECT *, row_number() OVER (ORDER BY updated_at, usage_id) AS place FROM {{bills}} WHERE updated_at IS NOT NULL)
GROUP BY page_number
