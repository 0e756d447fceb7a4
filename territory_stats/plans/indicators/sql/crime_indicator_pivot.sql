WITH cells AS (
    SELECT code_departement, annee, indicateur, count(*) AS copies,
           max(taux_pour_mille) FILTER (NOT isnan(taux_pour_mille)) AS rate
    FROM crime_stats
    WHERE code_departement IS NOT NULL AND annee IS NOT NULL AND indicateur IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT indicateur) FROM cells)) AS indicateur
    FROM (SELECT DISTINCT code_departement, annee FROM cells)
)
SELECT code_departement, annee, list(if(copies = 1, rate, NULL) ORDER BY indicateur) AS rates,
       (count(*) FILTER (copies > 1))::INT AS rejected_cells
FROM grid LEFT JOIN cells USING (code_departement, annee, indicateur) GROUP BY ALL
