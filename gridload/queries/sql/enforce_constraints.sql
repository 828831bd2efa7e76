SELECT entity, record_id, error_code FROM {{initial_outcomes}} WHERE NOT regexp_matches(error_code, '^(CUST|ACCT|USG)_')
