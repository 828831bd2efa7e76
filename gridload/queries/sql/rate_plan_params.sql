SELECT code AS rate_plan,
       try_cast(doc ->> '$.fixed' AS DECIMAL(10,2)) AS fixed_rate,
       try_cast(doc ->> '$.energy' AS DECIMAL(10,6)) AS energy_rate_per_kwh,
       try_cast(doc ->> '$.demand' AS DECIMAL(10,6)) AS demand_rate_per_kw,
       try_cast(doc ->> '$.tax' AS DECIMAL(10,6)) AS tax_rate
FROM (SELECT code, try_cast(attributes AS JSON) AS doc FROM code_value WHERE domain = 'RATE_PLAN' AND is_active)
