WITH steps AS (
    SELECT *, row_number() OVER history AS release_no,
           abs(rate - lag(rate) OVER history) > 0.000001 AS changed
    FROM sheet_rates WHERE rate IS NOT NULL
    WINDOW history AS (PARTITION BY code_departement, tick ORDER BY published_at, sheet_id)
)
SELECT code_departement, annee, quarter_no, count(*)::INT AS releases,
       (count(*) FILTER (changed))::INT AS changes, arg_min(rate, release_no) AS first_rate,
       arg_max(rate, release_no) AS last_rate, max(published_at) FILTER (changed) AS last_changed_at
FROM steps GROUP BY ALL HAVING changes > 0
