SELECT usage_id, (bill_end_date - bill_start_date + 1)::INT AS period_days, period_days = billing_days AS days_match,
       CASE WHEN regexp_full_match(billing_month, '(19|[2-9][0-9])[0-9]{2}-(0[1-9]|1[0-2])')
            THEN (billing_month || '-01')::DATE END AS month_start,
       last_day(month_start) AS month_end, (month_end - month_start + 1)::INT AS month_days,
       strftime(month_start - 1, '%Y-%m') AS previous_month,
       least(bill_start_date, bill_end_date) >= month_start AND greatest(bill_start_date, bill_end_date) <= month_end
           AS within_month
FROM {{bills}}
