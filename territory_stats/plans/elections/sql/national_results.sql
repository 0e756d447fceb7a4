WITH totals AS (
    SELECT election_year, tour, candidate, famille_politique, sum(votes)::BIGINT AS votes,
           count(*) FILTER (winner = candidate) AS departments_won
    FROM presidential_vote_totals
    LEFT JOIN department_winners USING (code_departement, election_year, tour)
    GROUP BY ALL
)
SELECT election_year, tour, candidate, famille_politique, votes,
       votes / nullif(sum(votes) OVER (PARTITION BY election_year, tour), 0) AS vote_share,
       row_number() OVER (PARTITION BY election_year, tour ORDER BY votes DESC, candidate)::INT
           AS place,
       departments_won
FROM totals
