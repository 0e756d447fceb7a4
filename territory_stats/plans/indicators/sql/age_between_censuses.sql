WITH known AS (
    SELECT code_departement, age_band, annee, value FROM decided_cells
    WHERE dataset = 'DS_RP_POPULATION_COMP' AND geo_level = 'DEP' AND value IS NOT NULL
      AND age_band IN ('Y15T24', 'Y25T54', 'Y_GE55')
), calendar AS (
    SELECT code_departement, age_band, unnest(range(min(annee), max(annee) + 1))::INT AS annee
    FROM known GROUP BY code_departement, age_band
)
SELECT calendar.*,
       CASE WHEN a.annee = b.annee THEN a.value
            ELSE (a.value * (b.annee - calendar.annee) + b.value * (calendar.annee - a.annee))
                 / (b.annee - a.annee) END AS population,
       a.annee <> b.annee AS interpolated
FROM calendar
ASOF JOIN known AS a ON a.code_departement = calendar.code_departement
 AND a.age_band = calendar.age_band AND a.annee <= calendar.annee
ASOF JOIN known AS b ON b.code_departement = calendar.code_departement
 AND b.age_band = calendar.age_band AND b.annee >= calendar.annee
