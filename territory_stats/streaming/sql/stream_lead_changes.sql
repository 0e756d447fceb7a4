WITH moments AS (
    SELECT DISTINCT code_departement, election_year, tour, reported_at AS moment FROM counted_lines
), standings AS (
    SELECT code_departement, election_year, tour, moment, candidate, sum(voix)::BIGINT AS votes
    FROM moments JOIN counted_lines USING (code_departement, election_year, tour)
    WHERE reported_at <= moment GROUP BY ALL
), leaders AS (
    SELECT * FROM standings
    QUALIFY row_number() OVER (PARTITION BY code_departement, election_year, tour, moment
                               ORDER BY votes DESC, candidate) = 1
), steps AS (
    SELECT *, candidate <> lag(candidate) OVER (
        PARTITION BY code_departement, election_year, tour ORDER BY moment) AS changed
    FROM leaders
)
SELECT code_departement, election_year, tour, arg_max(candidate, moment) AS leader,
       arg_max(votes, moment) AS leader_votes, (count(*) FILTER (changed))::INT AS lead_changes,
       coalesce(max(moment) FILTER (changed), min(moment)) AS leading_since
FROM steps GROUP BY ALL
