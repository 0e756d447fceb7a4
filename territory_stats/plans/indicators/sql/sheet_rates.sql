SELECT code_departement, annee, quarter_no, 4 * annee + quarter_no AS tick, sheet_id, published_at,
       is_newest, avg(rate) AS rate
FROM quarter_cells WHERE sheet_name = 'Département' GROUP BY ALL
