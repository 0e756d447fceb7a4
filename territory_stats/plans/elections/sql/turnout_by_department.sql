WITH lines AS (
    SELECT DISTINCT * FROM election_results
    WHERE id_election IS NOT NULL AND code_departement IS NOT NULL AND id_brut_miom IS NOT NULL
      AND voix >= 0 AND ratio_voix_inscrits >= 0 AND NOT isnan(ratio_voix_inscrits)
), returns AS (
    SELECT id_election, code_departement, id_brut_miom, sum(voix) AS cast_votes,
           sum(ratio_voix_inscrits) AS ratio
    FROM lines GROUP BY ALL
)
SELECT id_election, code_departement, count(*) AS stations, sum(cast_votes)::BIGINT AS votes,
       sum(100 * cast_votes / ratio) AS registered, votes / registered AS turnout
FROM returns WHERE cast_votes > 0 AND ratio > 0 GROUP BY id_election, code_departement
