SELECT code_departement, annee, quarter_no, rate, sheet_id FROM sheet_rates WHERE is_newest
