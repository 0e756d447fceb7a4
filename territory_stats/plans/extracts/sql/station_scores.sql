SELECT id_election, id_brut_miom, no_panneau, voix, ratio_voix_exprimes FROM election_results
