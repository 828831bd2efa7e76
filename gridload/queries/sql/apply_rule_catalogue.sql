SELECT entity, record_id, error_code,
       CASE error_code WHEN 'VAL-PREM-006' THEN 'SET_NULL' WHEN 'VAL-MTR-003' THEN 'DEFAULT' ELSE 'REJECT' END AS action
FROM (
    SELECT 'PREMISE' AS entity, premise_id AS record_id, unnest([
        if(coalesce(premise_type, '') NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL'), 'VAL-PREM-001', NULL),
        if(trim(address_line1, spaces) = '', 'VAL-PREM-002', NULL),
        if(trim(city, spaces) = '', 'VAL-PREM-003', NULL),
        if(NOT regexp_full_match(state_code, 'A[KLRZ]|C[AOT]|D[CE]|FL|GA|HI|I[ADLN]|K[SY]|LA|M[ADEINOST]|N[CDEHJMVY]'
                                             || '|O[HKR]|PA|RI|S[CD]|T[NX]|UT|V[AT]|W[AIVY]'), 'VAL-PREM-004', NULL),
        if(NOT regexp_full_match(zip_code, '[0-9]{5}|[0-9]{5}-[0-9]{4}'), 'VAL-PREM-005', NULL),
        if(geo_latitude NOT BETWEEN -90 AND 90 OR geo_longitude NOT BETWEEN -180 AND 180, 'VAL-PREM-006', NULL)
    ]) AS error_code
    FROM {{premises}}, {{white_space}} AS white(spaces)
    UNION ALL
    SELECT 'METER', meter_id, unnest([
        if(trim(meter_number, spaces) = '', 'VAL-MTR-001', NULL),
        if(coalesce(meter_type, '') NOT IN ('ANALOG', 'DIGITAL', 'AMI'), 'VAL-MTR-002', NULL),
        if(multiplier <= 0, 'VAL-MTR-003', NULL)
    ])
    FROM {{meters}}, {{white_space}} AS white(spaces)
    UNION ALL
    SELECT 'BILLING', billing_account_id, unnest([
        if(trim(billing_account_nbr, spaces) = '', 'VAL-BA-001', NULL),
        if(NOT regexp_full_match(billing_cycle, '0[1-9]|1[0-9]|20'), 'VAL-BA-002', NULL)
    ])
    FROM {{billing_accounts}}, {{white_space}} AS white(spaces)
)
WHERE error_code IS NOT NULL
