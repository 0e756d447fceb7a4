WITH votes AS (
    SELECT code_departement,
           try_cast(regexp_extract(id_election, '(\d{4})_pres_t1', 1) AS INT) AS election_year,
           min(reported_at) AS voted_at
    FROM election_results WHERE code_departement IS NOT NULL AND election_year IS NOT NULL
    GROUP BY ALL
)
SELECT votes.*, annee AS rate_year, quarter_no, rate, sheet_id
FROM votes LEFT JOIN sheet_rates AS known
  ON known.code_departement = votes.code_departement AND published_at < voted_at
 AND rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY votes.code_departement, election_year
                           ORDER BY tick DESC, published_at DESC, sheet_id DESC) = 1
