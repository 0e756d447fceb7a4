SELECT id_election, id_brut_miom, code_departement, voix, nom || ' ' || prenom AS candidat,
       famille_politique
FROM election_results
LEFT JOIN family_labels ON lookup_key = strip_accents(lower(nom || ' ' || prenom))
