SELECT own.*, later.delinquance_nombre AS next_nombre
FROM crime_by_department AS own LEFT JOIN crime_by_department AS later
  ON later.code_departement = own.code_departement AND later.annee = own.annee + 1
