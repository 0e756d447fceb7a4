SELECT code_departement, annee, indicateur, nombre, insee_pop, 1000 * nombre / insee_pop AS rate
FROM crime_stats
WHERE code_departement IS NOT NULL AND annee IS NOT NULL AND indicateur IS NOT NULL
  AND nombre >= 0 AND insee_pop > 0
QUALIFY row_number() OVER (PARTITION BY code_departement, annee, indicateur
                           ORDER BY nombre DESC, insee_pop DESC) = 1
