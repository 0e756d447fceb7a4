SELECT totals.*, count(*) AS source_rows
FROM crime_by_department AS totals JOIN crime_stats USING (code_departement, annee) GROUP BY ALL
