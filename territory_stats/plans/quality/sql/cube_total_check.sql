WITH cells AS (
    SELECT 'age' AS cube_name, code_departement, annee, '_T' AS status_code, value,
           age_band IN ('Y15T24', 'Y25T54', 'Y_GE55') AS is_band, age_band = 'Y_GE15' AS is_total
    FROM decided_cells WHERE dataset = 'DS_RP_POPULATION_COMP' AND geo_level = 'DEP'
    UNION ALL
    SELECT 'labour', code_departement, annee - 1, status_code, value,
           age_band IN ('Y15T24', 'Y25T54', 'Y55T64'), age_band = 'Y15T64'
    FROM decided_cells WHERE status_code IN ('1', '31', '33', '35', '36') AND geo_level = 'DEP'
)
SELECT cube_name, code_departement, annee, status_code,
       coalesce(sum(value) FILTER (is_band), 0) AS bands_sum,
       max(value) FILTER (is_total) AS published_total,
       (3 - count(value) FILTER (is_band))::INT AS missing_bands,
       CASE WHEN published_total IS NULL THEN 'no_total'
            WHEN abs(round(bands_sum - published_total, 3)) <= 1 THEN 'ok'
            WHEN missing_bands > 0 THEN 'incomplete'
            ELSE 'mismatch' END AS verdict
FROM cells GROUP BY cube_name, code_departement, annee, status_code
