SELECT code_departement, annee,
       coalesce(sum(nombre), 0)::BIGINT AS delinquance_nombre,
       avg(taux_pour_mille) FILTER (NOT isnan(taux_pour_mille)) AS delinquance_taux_pour_mille
FROM crime_stats WHERE code_departement IS NOT NULL AND annee IS NOT NULL
GROUP BY ALL
