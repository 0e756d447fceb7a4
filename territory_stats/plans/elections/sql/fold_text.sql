SELECT original, strip_accents(lower(original)) AS folded, count(*) AS occurrences,
       count(*) OVER (PARTITION BY strip_accents(lower(original))) AS spellings
FROM (SELECT unnest([nom, prenom, liste, libelle_abrege_liste, libelle_etendu_liste,
                     nom_tete_liste, binome]) AS original
      FROM election_results)
WHERE original IS NOT NULL GROUP BY original
