SELECT code_departement, annee, avg(rate) AS taux_chomage_taux_moyen,
       (count(DISTINCT quarter_no) FILTER (rate IS NOT NULL))::INT AS quarters_known,
       max(published_at) AS last_published
FROM quarter_cells WHERE sheet_name = 'Département' AND is_newest GROUP BY ALL
