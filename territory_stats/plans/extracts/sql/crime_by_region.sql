SELECT code_region, annee, indicateur, coalesce(sum(nombre), 0)::BIGINT AS nombre,
       avg(if(isnan(taux_pour_mille), NULL, taux_pour_mille)) AS taux_pour_mille
FROM crime_stats WHERE code_region IS NOT NULL AND annee IS NOT NULL AND indicateur IS NOT NULL
GROUP BY ALL
