WITH measures AS (
    SELECT code_departement, election_year, measure, amount
    FROM election_feature_table UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        crime_rate, unemployment_rate, income, senior_share, employed_share,
        share_gauche, share_centre, share_droite))
), pairs AS (
    SELECT election_year, a.measure AS measure_a, b.measure AS measure_b,
           a.amount + 0 * b.amount AS x, b.amount + 0 * a.amount AS y
    FROM measures AS a JOIN measures AS b USING (code_departement, election_year)
    WHERE a.measure < b.measure
)
SELECT election_year, measure_a, measure_b, count(x) AS departments,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL
