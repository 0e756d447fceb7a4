WITH revised AS (
    SELECT code_departement, annee, nombre, taux_pour_mille
    FROM crime_stats ANTI JOIN latest_crime_revisions USING (code_departement, annee, indicateur)
    WHERE code_departement IS NOT NULL AND annee IS NOT NULL
    UNION ALL
    SELECT code_departement, annee, nombre, taux_pour_mille
    FROM latest_crime_revisions WHERE NOT withdrawn
), rebuilt AS (
    SELECT code_departement, annee, coalesce(sum(nombre), 0)::BIGINT AS total,
           avg(taux_pour_mille) FILTER (NOT isnan(taux_pour_mille)) AS rate
    FROM revised GROUP BY ALL
), named AS (
    SELECT DISTINCT code_departement, annee, true AS is_named FROM latest_crime_revisions
)
SELECT code_departement, annee, former.delinquance_nombre AS previous_nombre,
       total AS delinquance_nombre, rate AS delinquance_taux_pour_mille,
       CASE WHEN previous_nombre IS NULL THEN 'inserted' WHEN total IS NULL THEN 'deleted'
            WHEN is_named THEN 'recomputed' ELSE 'untouched' END AS change_kind
FROM crime_by_department AS former
FULL JOIN rebuilt USING (code_departement, annee)
LEFT JOIN named USING (code_departement, annee)
