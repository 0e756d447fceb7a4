SELECT candidat, result_rows, famille_politique
FROM (SELECT nom || ' ' || prenom AS candidat, count(*) AS result_rows
      FROM election_results GROUP BY ALL)
LEFT JOIN family_labels ON lookup_key = strip_accents(lower(candidat))
