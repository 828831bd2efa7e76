WITH versions AS (
    SELECT *, if(updated_at >= TIMESTAMPTZ '2026-05-15 00:00:00+00', 2, 1) AS run,
           CASE WHEN upper(account_status) IN ('ACT', 'ACTIVE') THEN 'ACTIVE'
                WHEN upper(account_status) IN ('PND', 'PENDING') THEN 'PENDING'
                WHEN upper(account_status) IN ('CLO', 'CLOSED') THEN 'CLOSED'
                WHEN upper(account_status) IN ('INA', 'INACTIVE', 'SUS', 'DIS') THEN 'INACTIVE' END AS status,
           CASE WHEN deleted_flag = 'Y' THEN 'SOURCE_DELETED' WHEN status IN ('INACTIVE', 'CLOSED') THEN status END AS reason
    FROM (
        SELECT 'CUSTOMER' AS entity, customer_id AS record_id, c.*, l.titled || ', ' || f.titled AS full_name,
               [customer_id, first_name, last_name] AS required
        FROM utility_customer c JOIN {{title_cased}} f ON f.original = first_name JOIN {{title_cased}} l ON l.original = last_name
        UNION ALL BY NAME
        SELECT 'ACCOUNT' AS entity, energy_account_id AS record_id, *,
               [energy_account_id, customer_id, account_number, rate_class] AS required
        FROM energy_account
    )
), valid AS (
    FROM versions, {{white_space}} AS white(spaces)
    QUALIFY row_number() OVER (PARTITION BY entity, record_id, run ORDER BY updated_at DESC NULLS LAST) = 1
        AND status IS NOT NULL AND NOT list_contains([trim(value, spaces) FOR value IN required], '')
        AND (entity = 'ACCOUNT' OR customer_type IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL'))
), written AS (
    FROM valid v WHERE EXISTS (FROM valid c WHERE c.entity = 'CUSTOMER' AND c.record_id = v.customer_id AND c.run <= v.run)
)
SELECT entity, record_id, full_name, status AS account_status, (status = 'ACTIVE' AND reason IS NULL)::INT AS is_active,
       reason AS inactivation_reason,
       CASE WHEN reason IS NULL THEN NULL WHEN lag(reason) OVER runs IS NULL THEN updated_at ELSE lag(updated_at) OVER runs END
           AS inactivated_at,
       status_reason
FROM written
WINDOW runs AS (PARTITION BY entity, record_id ORDER BY run)
QUALIFY lead(run) OVER runs IS NULL
