-- The panel's non-null indicators as a long table.
SELECT code_departement, annee, indicator, indicator_value
FROM department_year_panel UNPIVOT (indicator_value FOR indicator IN (
    crime_rate, unemployment_rate, income, senior_share, employed_share))
