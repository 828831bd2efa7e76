SELECT disposition, count(*) AS bills, sum(kwh_usage) AS total_kwh, coalesce(sum(total_billed), 0) AS total_billed,
       count(DISTINCT energy_account_id) FILTER (duplicate_left) AS accounts_with_duplicates
FROM {{cohort_repair_plan}} GROUP BY disposition
