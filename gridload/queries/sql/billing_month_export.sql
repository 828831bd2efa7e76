FROM {{usage_billing_export}} WHERE billing_month = '2026-05'
