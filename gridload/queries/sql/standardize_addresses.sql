SELECT premise_id, town.titled AS city, region.titled AS county, upper(trim(p.state_code, ' ')) AS state_code,
       concat_ws(' ',
           concat_ws(', ', trim(address_line1, ' '), nullif(trim(address_line2, ' '), ''), nullif(town.titled, ''),
                     nullif(upper(trim(p.state_code, ' ')), '')),
           nullif(trim(zip_code, ' '), '')) AS mailing_address
FROM {{premises}} p
LEFT JOIN {{title_cased}} town ON town.original = p.city
LEFT JOIN {{title_cased}} region ON region.original = p.county
