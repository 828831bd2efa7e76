-- Every character that counts as white space. No-break spaces are not among them.
SELECT string_agg(chr(point::INT), '')
FROM range(12289) AS points(point)
WHERE point BETWEEN 9 AND 13 OR point BETWEEN 28 AND 32 OR point IN (5760, 8232, 8233, 8287, 12288)
   OR (point BETWEEN 8192 AND 8202 AND point <> 8199)
