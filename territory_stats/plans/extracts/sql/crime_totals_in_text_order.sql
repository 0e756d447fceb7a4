SELECT *, row_number() OVER (ORDER BY code_departement, annee) AS line_no FROM crime_by_department
