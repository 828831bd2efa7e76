-- Every name, city and county, with its title-cased form.
SELECT original, coalesce(array_to_string([
    CASE WHEN i = 1 OR trimmed[i - 1] IN (' ', '-') THEN upper(trimmed[i]) ELSE lower(trimmed[i]) END
    FOR i IN range(1, length(trimmed) + 1)
], ''), '') AS titled
FROM (
    SELECT DISTINCT original, trim(original, ' ') AS trimmed
    FROM (SELECT unnest([first_name, middle_name, last_name]) AS original FROM utility_customer
          UNION ALL SELECT unnest([city, county]) FROM premise)
    WHERE original IS NOT NULL
)
