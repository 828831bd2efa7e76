SELECT meter_id, premise_id, energy_account_id, rate_class
FROM {{meters}} JOIN {{premises}} USING (premise_id) JOIN {{accounts}} USING (energy_account_id)
WHERE is_active AND end_date IS NULL AND account_status = 'ACTIVE'
