WITH people AS (
    SELECT code_departement, annee, status_code,
           population_active_entre15et24 + population_active_entre25et54
               + population_active_entre55et64 AS total
    FROM labour_bands
), activity AS (
    SELECT code_departement, annee, sum(total) FILTER (status_code = '1') AS employed,
           sum(total) FILTER (status_code <> '1') AS inactive
    FROM people GROUP BY ALL
)
SELECT code_departement, annee, delinquance_nombre AS crime_count,
       delinquance_taux_pour_mille AS crime_rate, taux_chomage_taux_moyen AS unemployment_rate,
       age_moyen_entre15et24 AS age_15_24, age_moyen_entre25et54 AS age_25_54,
       age_moyen_plus55 AS age_55_plus,
       age_55_plus / nullif(age_15_24 + age_25_54 + age_55_plus, 0) AS senior_share,
       income, employed, inactive, employed / nullif(employed + inactive, 0) AS employed_share
FROM crime_by_department
FULL JOIN unemployment_by_department USING (code_departement, annee)
FULL JOIN age_structure USING (code_departement, annee)
FULL JOIN mean_incomes USING (code_departement, annee)
FULL JOIN activity USING (code_departement, annee)
