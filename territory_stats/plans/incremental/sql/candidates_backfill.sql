WITH sources AS (
    SELECT election_year - 1 AS annee, tour, count(*) AS source_rows
    FROM presidential_rows GROUP BY ALL
)
SELECT annee, tour, source_rows, count(*) AS stored_rows,
       count(DISTINCT code_departement) AS departments,
       count(*) - count(president_sortant_famille_politique) AS without_family
FROM sources JOIN presidential_candidates USING (annee)
WHERE tour = president_sortant_tour GROUP BY ALL
