SELECT id_election, prenom || ' ' || nom AS display_name, count(*) AS result_rows
FROM election_results GROUP BY ALL
