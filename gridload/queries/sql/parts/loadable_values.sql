-- The business columns that valid customers and accounts give each target table, as text by column name.
WITH valid AS (FROM {{judged_account_export}}, {{white_space}} AS white(spaces) WHERE error_code IS NULL)
SELECT 'tgt_customer' AS table_name, customer_id AS record_id, MAP {
    'first_name': first_name, 'last_name': last_name, 'middle_name': middle_name, 'name_suffix': name_suffix,
    'full_name_normalized': full_name_normalized, 'customer_type': customer_type,
    'customer_type_label': cust_type_label, 'preferred_language': coalesce(preferred_language, 'EN'),
    'account_status': customer_status, 'account_status_label': acct_status_label} AS cells
FROM {{customer_export}} WHERE customer_id IN (SELECT customer_id FROM {{judged_customers}} WHERE error_code IS NULL)
UNION ALL
SELECT 'tgt_energy_account', energy_account_id, MAP {
    'customer_id': customer_id, 'account_number': account_number, 'account_status': account_status,
    'service_type': coalesce(service_type, 'ELECTRIC'), 'rate_class': rate_class,
    'open_date': open_date::VARCHAR, 'close_date': close_date::VARCHAR}
FROM valid
UNION ALL
SELECT 'tgt_billing_account', billing_account_id, MAP {
    'energy_account_id': energy_account_id, 'billing_account_nbr': billing_account_nbr,
    'billing_cycle': billing_cycle, 'payment_method': coalesce(payment_method, 'PAPER_BILL'),
    'auto_pay_enrolled': (auto_pay_enrolled IS TRUE)::VARCHAR,
    'paperless_enrolled': (paperless_enrolled IS TRUE)::VARCHAR}
FROM valid WHERE trim(billing_account_id, spaces) <> ''
UNION ALL
SELECT 'tgt_premise', premise_id, MAP {
    'energy_account_id': energy_account_id, 'address_line1': address_line1, 'address_line2': address_line2,
    'city': city, 'state_code': state_code, 'zip_code': zip_code, 'county': county,
    'geo_latitude': geo_latitude::VARCHAR, 'geo_longitude': geo_longitude::VARCHAR,
    'premise_type': premise_type, 'full_address': full_address}
FROM valid WHERE trim(premise_id, spaces) <> ''
UNION ALL
SELECT 'tgt_meter', meter_id, MAP {
    'premise_id': premise_id, 'meter_number': meter_number, 'meter_type': coalesce(meter_type, 'ANALOG'),
    'install_date': install_date::VARCHAR}
FROM valid WHERE trim(meter_id, spaces) <> '' AND trim(premise_id, spaces) <> ''
