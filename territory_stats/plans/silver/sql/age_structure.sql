SELECT code_departement, annee,
       max(value) FILTER (age_band = 'Y15T24') AS age_moyen_entre15et24,
       max(value) FILTER (age_band = 'Y25T54') AS age_moyen_entre25et54,
       max(value) FILTER (age_band = 'Y_GE55') AS age_moyen_plus55
FROM decided_cells WHERE dataset = 'DS_RP_POPULATION_COMP' AND geo_level = 'DEP'
GROUP BY ALL
