WITH shares AS (
    SELECT code_departement, code_commune, election_year, bloc AS famille_politique,
           sum(if(lines.famille_politique = bloc, voix, 0)) / sum(voix) AS vote_share
    FROM (SELECT *, unnest(['gauche', 'centre', 'droite']) AS bloc FROM counted_lines) AS lines
    WHERE tour = 't1' AND code_commune IS NOT NULL GROUP BY ALL HAVING sum(voix) > 0
)
SELECT *, lag(election_year) OVER history AS previous_year,
       vote_share - lag(vote_share) OVER history AS swing
FROM shares
WINDOW history AS (
    PARTITION BY code_departement, code_commune, famille_politique ORDER BY election_year)
