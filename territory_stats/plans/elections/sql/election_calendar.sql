SELECT id_election,
       try_cast(regexp_extract(id_election, '(\d{4})_[a-z]+_t[12]', 1) AS INT) AS election_year,
       nullif(regexp_extract(id_election, '\d{4}_([a-z]+)_t[12]', 1), '') AS election_kind,
       nullif(regexp_extract(id_election, '\d{4}_[a-z]+_(t[12])', 1), '') AS tour,
       election_year - 1 AS annee, count(*) AS result_rows,
       count(DISTINCT id_brut_miom) AS stations, count(DISTINCT code_departement) AS departments,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM election_results GROUP BY id_election
