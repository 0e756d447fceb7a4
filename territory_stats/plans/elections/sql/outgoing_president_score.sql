WITH elected AS (
    SELECT election_year AS elected_in, candidate AS outgoing, famille_politique AS outgoing_family
    FROM national_results WHERE tour = 't2' AND place = 1
), scores AS (
    SELECT code_departement, election_year, outgoing, outgoing_family, elected_in,
           max(vote_share) FILTER (candidate = outgoing) AS own_share,
           sum(CASE WHEN famille_politique = outgoing_family THEN vote_share
                    WHEN outgoing_family IS NOT NULL THEN 0 END) AS family_share
    FROM presidential_vote_totals ASOF JOIN elected ON election_year > elected_in
    WHERE tour = 't1' AND vote_share IS NOT NULL GROUP BY ALL
)
SELECT scores.* EXCLUDE (elected_in), victory.vote_share AS elected_share
FROM scores LEFT JOIN presidential_vote_totals AS victory
  ON victory.code_departement = scores.code_departement AND victory.election_year = elected_in
 AND victory.tour = 't2' AND victory.candidate = outgoing
