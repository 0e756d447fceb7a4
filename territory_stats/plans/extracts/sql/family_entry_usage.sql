SELECT entry_idx, written_key AS nom, label AS famille_politique, count(result.nom) AS result_rows
FROM lookup_entries LEFT JOIN election_results AS result
  ON lookup_key = strip_accents(lower(result.nom || ' ' || prenom))
WHERE file_name = 'families.json' GROUP BY ALL
