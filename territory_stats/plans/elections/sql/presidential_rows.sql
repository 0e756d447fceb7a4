SELECT result.*,
       try_cast(regexp_extract(id_election, '(\d{4})_pres_(t[12])', 1) AS INT) AS election_year,
       regexp_extract(id_election, '(\d{4})_pres_(t[12])', 2) AS tour,
       strip_accents(lower(nom || ' ' || prenom)) AS candidate, famille_politique
FROM election_results AS result
LEFT JOIN family_labels ON lookup_key = strip_accents(lower(nom || ' ' || prenom))
WHERE regexp_matches(id_election, '\d{4}_pres_t[12]')
