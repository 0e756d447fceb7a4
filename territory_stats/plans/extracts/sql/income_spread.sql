SELECT code_departement, annee, max(value) FILTER (income_measure = 'D1_SL') AS first_decile,
       max(value) FILTER (income_measure = 'MED_SL') AS median_income,
       max(value) FILTER (income_measure = 'D9_SL') AS ninth_decile,
       ninth_decile / nullif(first_decile, 0) AS decile_ratio
FROM decided_cells WHERE geo_level = 'DEP' AND income_measure IN ('D1_SL', 'MED_SL', 'D9_SL')
GROUP BY code_departement, annee
