SELECT sheet_name, code_departement AS area_code, annee, avg(rate) AS taux_chomage_taux_moyen
FROM quarter_cells WHERE is_newest GROUP BY ALL
