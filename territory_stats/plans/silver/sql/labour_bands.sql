SELECT code_departement, annee - 1 AS annee, status_code,
       coalesce(statut_emploi, '0') AS statut_emploi,
       coalesce(max(value) FILTER (age_band = 'Y15T24'), 0) AS population_active_entre15et24,
       coalesce(max(value) FILTER (age_band = 'Y25T54'), 0) AS population_active_entre25et54,
       coalesce(max(value) FILTER (age_band = 'Y55T64'), 0) AS population_active_entre55et64
FROM decided_cells LEFT JOIN status_labels ON lookup_key = status_code
WHERE geo_level = 'DEP' AND status_code IN ('1', '31', '33', '35', '36')
GROUP BY ALL
