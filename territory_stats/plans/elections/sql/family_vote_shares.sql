WITH totals AS (
    SELECT code_departement, election_year, tour, sum(votes)::BIGINT AS total,
           sum(if(famille_politique = 'gauche', votes, 0)) AS gauche,
           sum(if(famille_politique = 'centre', votes, 0)) AS centre,
           sum(if(famille_politique = 'droite', votes, 0)) AS droite
    FROM presidential_vote_totals GROUP BY ALL
)
SELECT code_departement, election_year, tour, total AS votes, gauche / total AS share_gauche,
       centre / total AS share_centre, droite / total AS share_droite,
       (total - gauche - centre - droite) / total AS share_other,
       CASE greatest(gauche, centre, droite) WHEN 0 THEN NULL WHEN centre THEN 'centre'
            WHEN droite THEN 'droite' ELSE 'gauche' END AS leading_family
FROM totals WHERE total > 0
