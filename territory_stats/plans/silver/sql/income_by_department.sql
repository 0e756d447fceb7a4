SELECT code_departement, annee, value AS revenu_moyen
FROM newest_observations WHERE income_measure = 'MED_SL' AND geo_level = 'DEP'
