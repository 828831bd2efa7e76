SELECT energy_account_id, new.record_effective_ts,
       new.billing_account_id IS DISTINCT FROM old.billing_account_id AS billing_changed,
       new.premise_id IS DISTINCT FROM old.premise_id AS premise_changed,
       new.meter_id IS DISTINCT FROM old.meter_id AS meter_changed,
       new.email_address IS DISTINCT FROM old.email_address AS email_changed,
       new.phone_number IS DISTINCT FROM old.phone_number AS phone_changed
FROM {{account_export}} new JOIN {{early account_export}} old USING (energy_account_id)
WHERE new.record_effective_ts < TIMESTAMPTZ '2026-05-15 00:00:00+00'
  AND (billing_changed OR premise_changed OR meter_changed OR email_changed OR phone_changed)
