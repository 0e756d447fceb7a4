-- The quarter cells of every accepted sheet, and whether theirs is the newest sheet to hold them.
SELECT sheet_name, sheet_id, row_idx, published_at, area_code AS code_departement,
       column_name[4:]::INT AS annee, column_name[2]::INT AS quarter_no,
       CASE WHEN regexp_full_match(cell_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(cell_text AS DOUBLE) END AS rate,
       rank() OVER (PARTITION BY sheet_name, area_code, column_name
                    ORDER BY published_at DESC, sheet_id DESC) = 1 AS is_newest
FROM headed_cells
WHERE trim(written_code, ' ') <> '' AND regexp_full_match(column_name, 'T[1-4]_\d{4}')
