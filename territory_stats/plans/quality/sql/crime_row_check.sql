WITH judged AS (
    SELECT code_departement, count(*) OVER (PARTITION BY code_departement) AS department_rows,
           code_departement IS NULL OR annee IS NULL OR indicateur IS NULL AS missing_key,
           NOT missing_key AND count(*) OVER (PARTITION BY code_departement, annee, indicateur) > 1
               AS repeated_key,
           nombre < 0 AS negative_count,
           coalesce(insee_pop, 0) <= 0 AS bad_population,
           nombre IS NOT NULL AND coalesce(isnan(taux_pour_mille), true) AS missing_rate,
           insee_pop > 0 AND NOT isnan(taux_pour_mille)
               AND abs(taux_pour_mille - 1000 * nombre / insee_pop) > 0.001 AS wrong_rate
    FROM crime_stats
)
SELECT code_departement, rule_name, count(*) AS broken_rows, department_rows
FROM judged UNPIVOT (broken FOR rule_name IN (
    missing_key, repeated_key, negative_count, bad_population, missing_rate, wrong_rate))
WHERE broken GROUP BY ALL
