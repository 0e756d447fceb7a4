-- Every CSV record of every sheet, as unquoted cells.
WITH split AS (
    SELECT sheet_id, file_name, sheet_name, published_at,
           regexp_extract_all(
               csv_text || CASE WHEN suffix(csv_text, chr(10)) THEN '' ELSE chr(10) END,
               '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS lines
    FROM report_sheets WHERE csv_text <> ''
), numbered AS (
    SELECT * EXCLUDE (lines), len(lines)::INT AS record_count, unnest(lines) AS line,
           (generate_subscripts(lines, 1) - 1)::INT AS row_idx
    FROM split
)
SELECT * EXCLUDE (line),
       [nullif(CASE WHEN prefix(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
FROM numbered
