SELECT coalesce(COLUMNS('^code_'), '0'), coalesce(annee, 0) AS annee,
       coalesce(indicateur, '0') AS indicateur,
       coalesce(unite_de_compte, '0') AS unite_de_compte, coalesce(nombre, 0) AS nombre,
       coalesce(if(isnan(taux_pour_mille), NULL, taux_pour_mille), 0) AS taux_pour_mille,
       coalesce(COLUMNS('^insee_'), 0)
FROM crime_stats
