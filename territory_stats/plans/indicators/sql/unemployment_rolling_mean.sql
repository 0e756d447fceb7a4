WITH series AS (SELECT * FROM sheet_rates WHERE is_newest AND rate IS NOT NULL)
SELECT code_departement, own.annee, own.quarter_no, own.rate,
       (count(*) FILTER (other.tick > own.tick - 4))::INT AS quarters_used,
       avg(other.rate) FILTER (other.tick > own.tick - 4) AS rolling_mean,
       max(other.rate) FILTER (other.tick = own.tick - 4) AS year_ago_rate
FROM series AS own JOIN series AS other USING (code_departement)
WHERE other.tick BETWEEN own.tick - 4 AND own.tick GROUP BY ALL
