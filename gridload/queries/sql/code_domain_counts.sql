SELECT domain, count(*) AS code_count, count(*) OVER () AS domain_count FROM code_value GROUP BY domain
