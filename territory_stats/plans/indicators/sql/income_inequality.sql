WITH weighted AS (
    SELECT code_departement, annee, income AS x, max(insee_pop) AS w
    FROM mean_incomes JOIN crime_stats USING (code_departement, annee)
    GROUP BY ALL HAVING x > 0 AND w > 0
), compared AS (
    SELECT annee, a.code_departement, a.x, a.w, sum(b.w * abs(a.x - b.x)) AS differences,
           2 * sum(b.w) FILTER (b.x <= a.x) >= sum(b.w) AS reaches_half
    FROM weighted AS a JOIN weighted AS b USING (annee) GROUP BY ALL
)
SELECT annee, count(*) AS departments, sum(w)::BIGINT AS population,
       sum(w * x) / sum(w) AS mean_income, min(x) FILTER (reaches_half) AS median_income,
       sum(w * differences) / (2 * sum(w) * sum(w * x)) AS gini
FROM compared GROUP BY ALL
