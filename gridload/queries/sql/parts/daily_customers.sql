-- What the daily load makes of each extracted customer and account, after an initial load of early rows.
FROM {{initial_customers}}
WHERE (record_effective_ts, customer_id) > (
    SELECT coalesce(max((record_effective_ts, customer_id)), (to_timestamp(0), ''))
    FROM {{early initial_customers}} WHERE error_code IS NULL
)
