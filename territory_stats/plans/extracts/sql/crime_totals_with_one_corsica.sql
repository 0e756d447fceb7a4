SELECT if(code_departement IN ('2A', '2B'), '20', code_departement) AS code_departement, annee,
       coalesce(sum(nombre), 0)::BIGINT AS delinquance_nombre,
       avg(if(isnan(taux_pour_mille), NULL, taux_pour_mille)) AS delinquance_taux_pour_mille
FROM crime_stats WHERE code_departement IS NOT NULL AND annee IS NOT NULL GROUP BY ALL
