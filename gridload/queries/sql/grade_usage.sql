SELECT usage_id,
       CASE WHEN kwh_usage < 0 THEN 'FAIL_NEG_KWH'
            WHEN peak_demand_kw < 0 THEN 'FAIL_NEG_KW'
            WHEN bill_end_date <= bill_start_date THEN 'FAIL_DATE_ORDER'
            WHEN NOT has_plan THEN 'FAIL_UNKNOWN_RATE'
            WHEN mismatch THEN 'WARN_KWH_MISMATCH'
            ELSE 'PASS' END AS usage_grade
FROM {{judged_usage}} JOIN {{meter_read_check}} USING (usage_id)
