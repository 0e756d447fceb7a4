WITH elected AS (
    SELECT election_year, candidate AS president, vote_share AS national_share
    FROM national_results WHERE tour = 't2' AND place = 1 AND votes > 0
), totals AS (
    SELECT code_departement, code_commune, election_year, candidate, sum(voix) AS votes
    FROM counted_lines WHERE tour = 't2' AND code_commune IS NOT NULL GROUP BY ALL
), runoffs AS (
    SELECT code_departement, code_commune, election_year, national_share, sum(votes) AS total,
           sum(if(candidate = president, votes, 0)) AS own,
           max(if(candidate = president, 0, votes)) AS rival
    FROM totals JOIN elected USING (election_year) GROUP BY ALL
)
SELECT code_departement, code_commune, count(*)::INT AS elections,
       (count(*) FILTER (own > rival))::INT AS matches,
       avg(abs(own / total - national_share)) AS mean_gap,
       count(*) FILTER (own > rival) = (SELECT count(*) FROM elected) AS is_bellwether
FROM runoffs WHERE total > 0 GROUP BY code_departement, code_commune
