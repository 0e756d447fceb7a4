SELECT * FROM crime_revisions
WHERE code_departement IS NOT NULL AND annee IS NOT NULL AND indicateur IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code_departement, annee, indicateur
                           ORDER BY published_at DESC, revision_id DESC) = 1
