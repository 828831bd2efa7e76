SELECT usage_id, factor AS multiplier,
       round((curr_meter_reading::DECIMAL(20,3) - prev_meter_reading) * factor, 6)::DECIMAL(24,6) AS read_kwh,
       coalesce(abs(read_kwh - kwh_usage) > 0.001, false) AS mismatch
FROM (
    SELECT *, (CASE WHEN multiplier > 0 THEN multiplier ELSE 1 END)::DECIMAL(10,4) AS factor
    FROM {{bills}} LEFT JOIN (SELECT meter_id, multiplier FROM {{meters}}) USING (meter_id)
)
