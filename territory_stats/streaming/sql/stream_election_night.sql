WITH windows AS (
    SELECT id_election, code_departement,
           time_bucket(INTERVAL 15 MINUTE, reported_at) AS window_start,
           count(DISTINCT id_brut_miom) AS stations, sum(voix)::BIGINT AS votes
    FROM (SELECT DISTINCT * FROM election_results)
    WHERE id_election IS NOT NULL AND code_departement IS NOT NULL AND voix >= 0 GROUP BY ALL
)
SELECT *, sum(votes) OVER (PARTITION BY id_election, code_departement ORDER BY window_start)::BIGINT
              AS votes_so_far
FROM windows
