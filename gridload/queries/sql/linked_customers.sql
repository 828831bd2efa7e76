WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, contact_type, contact_value FROM {{standardize_contacts}}
    WHERE contact_type IN ('EMAIL', 'PHONE') AND contact_value IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM utility_customer)
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM holders a JOIN holders b USING (contact_type, contact_value)
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM utility_customer
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
