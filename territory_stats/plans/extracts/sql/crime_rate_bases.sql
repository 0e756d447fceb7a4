SELECT code_departement, annee, unnest(['inhabitants', 'dwellings']) AS base,
       unnest([max(insee_pop), max(insee_log)]) AS base_size
FROM crime_stats WHERE code_departement IS NOT NULL AND annee IS NOT NULL
GROUP BY code_departement, annee
