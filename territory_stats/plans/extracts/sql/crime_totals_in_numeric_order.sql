SELECT * EXCLUDE (first_position), row_number() OVER (ORDER BY first_position) AS line_no
FROM crime_by_department
JOIN (SELECT code_departement, annee, min(numeric_position) AS first_position
      FROM department_sort_orders GROUP BY ALL) USING (code_departement, annee)
