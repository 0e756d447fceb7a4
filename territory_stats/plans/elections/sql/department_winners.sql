SELECT code_departement, election_year, tour, candidate AS winner,
       famille_politique AS winner_family, votes AS winner_votes,
       lead(candidate) OVER ranking AS runner_up,
       vote_share - coalesce(lead(vote_share) OVER ranking, 0) AS margin
FROM presidential_vote_totals WHERE vote_share IS NOT NULL
WINDOW ranking AS (
    PARTITION BY code_departement, election_year, tour ORDER BY votes DESC, candidate)
QUALIFY row_number() OVER ranking = 1
