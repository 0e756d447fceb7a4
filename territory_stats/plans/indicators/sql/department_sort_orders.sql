WITH as_text AS (
    SELECT row_number() OVER (ORDER BY code_departement, annee, indicateur) AS text_position, *,
           CASE WHEN code_departement = '2A' THEN 1000 WHEN code_departement = '2B' THEN 1001
                WHEN regexp_full_match(code_departement, '\d+')
                THEN try_cast(code_departement AS HUGEINT) END AS sort_number
    FROM (SELECT DISTINCT code_departement, annee, indicateur FROM crime_stats)
)
SELECT text_position, row_number() OVER (ORDER BY sort_number, text_position) AS numeric_position,
       code_departement, annee, indicateur
FROM as_text
