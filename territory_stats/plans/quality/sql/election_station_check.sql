WITH lines AS (
    SELECT *, count(*) AS copies FROM election_results
    WHERE id_election IS NOT NULL AND id_brut_miom IS NOT NULL GROUP BY ALL
), totalled AS (
    SELECT *, sum(if(voix >= 0, voix, 0)) OVER (PARTITION BY id_election, id_brut_miom) AS total
    FROM lines
)
SELECT id_election, id_brut_miom, count(*) AS line_count,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (voix IS NULL OR voix < 0) AS bad_votes, total::BIGINT AS votes,
       count(*) FILTER (total > 0 AND voix >= 0 AND NOT isnan(ratio_voix_exprimes)
                        AND abs(ratio_voix_exprimes - 100 * voix / total) > 0.011) AS wrong_ratios
FROM totalled GROUP BY ALL HAVING repeated_rows + bad_votes + wrong_ratios > 0
