SELECT energy_account_id, customer_id,
       CASE WHEN a.deleted_flag = 'Y' OR c.deleted_flag = 'Y'
              OR list_has_any([a.account_status, c.account_status], ['CLO', 'CLOSED']) THEN 'CLOSED'
            WHEN list_has_any([a.account_status, c.account_status], ['INA', 'INACTIVE', 'SUS', 'DIS']) THEN 'INACTIVE'
            WHEN c.account_status IN ('PND', 'PENDING') THEN 'PENDING'
            ELSE 'ACTIVE' END AS combined_status,
       CASE WHEN combined_status IN ('CLOSED', 'INACTIVE') OR close_date < DATE '2026-06-01' THEN 0 ELSE 1 END AS is_active
FROM {{accounts}} a JOIN {{customers}} c USING (customer_id)
