-- Leaves out: error_message
SELECT customer_id, error_code FROM {{judged_customers}}
