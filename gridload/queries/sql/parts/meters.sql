FROM meter QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY updated_at DESC NULLS LAST) = 1
