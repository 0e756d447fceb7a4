SELECT dataset, geo_level, code_departement, annee, age_band, status_code, income_measure,
       CASE WHEN count(*) = 1 THEN max(value) END AS value
FROM newest_observations GROUP BY ALL
