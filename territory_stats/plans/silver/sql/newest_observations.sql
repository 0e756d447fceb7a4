SELECT * FROM area_observations
QUALIFY rank() OVER (
    PARTITION BY dataset, geo_level, code_departement, annee, age_band, status_code, income_measure
    ORDER BY fetched_at DESC, page_id DESC) = 1
