WITH census AS (
    SELECT code_departement, annee, max(value) FILTER (status_code = '1') AS employed,
           max(value) FILTER (status_code = '2') AS seeking,
           max(value) FILTER (status_code = '_T') AS everyone
    FROM decided_cells
    WHERE geo_level = 'DEP' AND age_band = 'Y15T64' AND status_code IN ('1', '2', '_T')
    GROUP BY ALL
)
SELECT code_departement, annee AS census_year,
       100 * employed / nullif(everyone, 0) AS employment_rate,
       100 * seeking / nullif(employed + seeking, 0) AS census_unemployment_rate,
       taux_chomage_taux_moyen AS reported_unemployment_rate
FROM census LEFT JOIN unemployment_by_department USING (code_departement, annee)
