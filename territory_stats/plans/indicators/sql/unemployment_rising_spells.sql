WITH rising AS (
    SELECT *, 4 * annee + quarter_no AS tick, printf('T%d_%04d', quarter_no, annee) AS label
    FROM unemployment_rolling_mean WHERE rate - year_ago_rate > 0.000001
), runs AS (
    SELECT *, tick - row_number() OVER (PARTITION BY code_departement ORDER BY tick) AS spell
    FROM rising
)
SELECT code_departement,
       arg_min(label, tick) AS first_quarter, arg_max(label, tick) AS last_quarter,
       count(*)::INT AS quarters, max(rate) AS peak_rate, max(rate - year_ago_rate) AS largest_rise
FROM runs GROUP BY code_departement, spell HAVING count(*) >= 4
