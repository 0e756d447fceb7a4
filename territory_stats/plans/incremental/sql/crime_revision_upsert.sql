WITH originals AS (
    SELECT code_departement, annee, indicateur, nombre,
           if(isnan(taux_pour_mille), NULL, taux_pour_mille) AS rate
    FROM crime_stats ANTI JOIN latest_crime_revisions USING (code_departement, annee, indicateur)
    WHERE code_departement IS NOT NULL AND annee IS NOT NULL AND indicateur IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_departement, annee, indicateur
                               ORDER BY nombre DESC NULLS LAST, rate DESC NULLS LAST) = 1
)
SELECT code_departement, annee, indicateur, nombre,
       if(isnan(taux_pour_mille), NULL, taux_pour_mille) AS taux_pour_mille, revision_id
FROM latest_crime_revisions WHERE NOT withdrawn
UNION ALL
SELECT *, NULL FROM originals
