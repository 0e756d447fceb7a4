SELECT *, count(*) OVER alike AS peers, avg(indicator_value) OVER alike AS peer_mean,
       rank() OVER (alike ORDER BY round(indicator_value, 9) DESC) AS place
FROM indicator_values WINDOW alike AS (PARTITION BY annee, indicator)
