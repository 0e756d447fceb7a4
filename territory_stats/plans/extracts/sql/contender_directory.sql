SELECT id_election, strip_accents(lower(written)) AS contender,
       count(DISTINCT written) AS spellings, count(*) AS result_rows
FROM (SELECT id_election, coalesce(liste, binome, nom || ' ' || prenom) AS written
      FROM election_results)
GROUP BY ALL
