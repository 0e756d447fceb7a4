SELECT * EXCLUDE (cells), cells[col_idx + 1] AS cell_text
FROM (SELECT * EXCLUDE (header), unnest(header) AS column_name,
             (generate_subscripts(header, 1) - 1)::INT AS col_idx
      FROM headed_records WHERE list_contains(header, 'Code'))
WHERE column_name NOT IN ('Code', 'Libellé')
