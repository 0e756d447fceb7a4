SELECT code_departement, id_brut_miom, min(held) AS first_year, max(held) AS last_year,
       count(*) - count(held) AS undated_rows
FROM (SELECT *, try_cast(regexp_extract(id_election, '(\d{4})_[a-z]+_t[12]', 1) AS INT) AS held
      FROM election_results)
GROUP BY ALL
