WITH headers AS (
    SELECT sheet_id, row_idx AS header_idx,
           [idx FOR idx IN range(1, len(cells) + 1)
            IF regexp_full_match(cells[idx], 'T[1-4]_\d{4}')] AS positions
    FROM sheet_records WHERE list_contains(cells, 'Code')
    QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY row_idx) = 1
), rate_cells AS (
    SELECT sheet_id, row_idx, row_idx >= record_count - 4 AS is_lost,
           unnest(list_select(cells, positions)) AS cell
    FROM sheet_records JOIN headers USING (sheet_id) WHERE row_idx > header_idx
), data_records AS (
    SELECT sheet_id, row_idx, is_lost, count(*) FILTER (trim(cell, ' ') <> '') AS filled,
           count(*) FILTER (regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
               AS numbers
    FROM rate_cells GROUP BY ALL HAVING numbers > 0
), sizes AS (
    SELECT sheet_id, count(row_idx)::INT AS record_count
    FROM report_sheets LEFT JOIN sheet_records USING (sheet_id) GROUP BY ALL
)
SELECT sheet_id, record_count, header_idx, coalesce(len(positions), 0)::INT AS quarter_columns,
       count(row_idx)::INT AS data_rows, (count(*) FILTER (is_lost))::INT AS lost_rows,
       coalesce(sum(filled - numbers), 0)::INT AS bad_cells,
       CASE WHEN header_idx IS NULL THEN 'no_header' WHEN header_idx <> 3 THEN 'header_moved'
            WHEN lost_rows > 0 THEN 'rows_lost' ELSE 'ok' END AS verdict
FROM sizes LEFT JOIN headers USING (sheet_id) LEFT JOIN data_records USING (sheet_id)
GROUP BY sheet_id, record_count, header_idx, positions
