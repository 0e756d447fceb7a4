SELECT code_departement, election_year, tour, candidate, famille_politique,
       sum(voix)::BIGINT AS votes,
       sum(voix)
           / nullif(sum(sum(voix)) OVER (PARTITION BY code_departement, election_year, tour), 0)
           AS vote_share
FROM counted_lines GROUP BY code_departement, election_year, tour, candidate, famille_politique
