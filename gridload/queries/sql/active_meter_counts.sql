SELECT premise_id, energy_account_id, count(*) FILTER (is_active) AS active_meters,
       ['NONE', 'OK', 'MULTIPLE'][least(active_meters, 2) + 1] AS finding
FROM {{premises}} LEFT JOIN {{meters}} USING (premise_id)
WHERE end_date IS NULL
GROUP BY premise_id, energy_account_id
