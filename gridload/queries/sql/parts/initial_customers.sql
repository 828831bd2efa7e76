-- What an initial load makes of each customer, account and bill: a null error_code means written.
SELECT customer_id, record_effective_ts, customer_status,
       coalesce(j.error_code, CASE WHEN length(e.full_name_normalized) > 300 THEN 'TOO_LONG' END) AS error_code
FROM {{customer_export}} e JOIN {{judged_customers}} j USING (customer_id)
