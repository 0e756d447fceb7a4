WITH placed AS (
    SELECT *, 1 + 10 * (row_number() OVER (election ORDER BY income, code_departement) - 1)
                  // count(*) OVER election AS tenth
    FROM family_vote_shares JOIN mean_incomes USING (code_departement)
    WHERE tour = 't1' AND annee = election_year - 1 AND income IS NOT NULL
    WINDOW election AS (PARTITION BY election_year)
)
SELECT election_year, tenth::INT AS decile, count(*) AS departments, min(income) AS low_income,
       max(income) AS high_income, sum(votes)::BIGINT AS votes,
       weighted_avg(share_gauche, votes) AS share_gauche,
       weighted_avg(share_centre, votes) AS share_centre,
       weighted_avg(share_droite, votes) AS share_droite
FROM placed GROUP BY election_year, tenth
