FROM premise QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY updated_at DESC NULLS LAST) = 1
