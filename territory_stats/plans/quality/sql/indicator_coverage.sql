WITH indicators(indicator) AS (
    VALUES ('crime_rate'), ('unemployment_rate'), ('income'), ('senior_share'), ('employed_share')
)
SELECT code_departement, indicator, count(indicator_value)::INT AS filled_years,
       min(annee) FILTER (indicator_value IS NOT NULL) AS first_year,
       max(annee) FILTER (indicator_value IS NOT NULL) AS last_year,
       coalesce(list(annee ORDER BY annee) FILTER (indicator_value IS NULL AND annee NOTNULL), [])
           AS missing_years
FROM (SELECT code_departement, unnest((SELECT list(indicator) FROM indicators)) AS indicator
      FROM (SELECT DISTINCT code_departement FROM department_year_panel))
LEFT JOIN (SELECT DISTINCT indicator, annee FROM indicator_values) USING (indicator)
LEFT JOIN indicator_values USING (code_departement, indicator, annee)
GROUP BY ALL
