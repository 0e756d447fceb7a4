SELECT code_departement, election_kind, tour, count(*) AS result_rows
FROM election_results LEFT JOIN election_calendar USING (id_election) GROUP BY ALL
