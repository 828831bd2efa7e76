-- Leaves out: description
SELECT check_id, if(count(record_id) = 0, 'PASS', 'FAIL') AS status, count(record_id) AS offending_rows
FROM (SELECT 'V-RI-00' || n AS check_id FROM range(1, 7) AS numbers(n)) LEFT JOIN {{find_orphans}} USING (check_id)
GROUP BY check_id
