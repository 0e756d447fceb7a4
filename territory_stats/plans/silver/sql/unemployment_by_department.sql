SELECT code_departement, annee, avg(rate) AS taux_chomage_taux_moyen
FROM quarter_cells WHERE sheet_name = 'Département' AND is_newest
GROUP BY ALL
