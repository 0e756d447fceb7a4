SELECT DISTINCT id_brut_miom, code_departement, code_commune, code_bv FROM election_results
