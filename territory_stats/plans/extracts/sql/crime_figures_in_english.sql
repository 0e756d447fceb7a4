SELECT code_departement AS department_code, code_region AS region_code, annee AS calendar_year,
       indicateur AS offence, unite_de_compte AS counting_unit, nombre AS recorded_count,
       taux_pour_mille AS rate_per_thousand, insee_pop AS inhabitants, insee_log AS dwellings
FROM crime_stats
