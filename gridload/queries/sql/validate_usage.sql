-- Leaves out: error_message
SELECT usage_id, error_code FROM {{judged_usage}}
