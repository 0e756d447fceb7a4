WITH figures AS (
    SELECT * FROM decided_cells
    WHERE dataset = 'DS_RP_POPULATION_COMP' AND value IS NOT NULL
      AND age_band IN ('Y15T24', 'Y25T54', 'Y_GE55')
)
SELECT whole.code_departement AS code_region, whole.annee, whole.age_band,
       whole.value AS published_value, count(member.code_departement) AS departments,
       count(piece.value) AS reporting, sum(piece.value) AS departments_sum,
       sum(piece.value) / nullif(whole.value, 0) AS coverage
FROM figures AS whole
LEFT JOIN department_regions AS member ON member.code_region = whole.code_departement
LEFT JOIN figures AS piece
  ON piece.geo_level = 'DEP' AND piece.code_departement = member.code_departement
 AND piece.annee = whole.annee AND piece.age_band = whole.age_band
WHERE whole.geo_level = 'REG'
GROUP BY whole.code_departement, whole.annee, whole.age_band, whole.value
