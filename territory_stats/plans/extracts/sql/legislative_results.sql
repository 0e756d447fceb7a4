SELECT * FROM election_results
WHERE contains(id_election, 'legi_t1') OR contains(id_election, 'legi_t2')
