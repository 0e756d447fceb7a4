SELECT * FROM presidential_candidates
