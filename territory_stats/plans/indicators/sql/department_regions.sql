SELECT code_departement, first(code_region ORDER BY mentions DESC, code_region) AS code_region
FROM (SELECT code_departement, code_region, count(*) AS mentions FROM crime_stats GROUP BY ALL)
WHERE code_departement IS NOT NULL AND code_region IS NOT NULL GROUP BY ALL
