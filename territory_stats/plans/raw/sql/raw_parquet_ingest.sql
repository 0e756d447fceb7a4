WITH counted AS (
    SELECT 'crime_stats' AS table_name, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM crime_stats) ON COLUMNS(*))
    JOIN (DESCRIBE crime_stats) ON name = column_name
    UNION ALL
    SELECT 'election_results', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM election_results) ON COLUMNS(*))
    JOIN (DESCRIBE election_results) ON name = column_name
), described AS (
    SELECT file_name[:-6] AS table_name, unnest(json_keys(body)) AS column_name,
           unnest(json_extract(body, '$.*')) AS entry
    FROM metadata_files WHERE file_name IN ('crime_stats.json', 'election_results.json')
)
SELECT table_name, column_name, column_type IS NOT NULL AS is_stored,
       entry ->> 'nom' AS declared_name, entry ->> 'type' AS declared_type,
       entry ->> 'description' AS description, value AS filled_rows,
       CASE WHEN column_type IS NULL OR entry IS NULL THEN NULL
            WHEN declared_type IN ('int', 'year') THEN column_type IN ('INTEGER', 'BIGINT')
            WHEN declared_type = 'float' THEN column_type IN ('FLOAT', 'DOUBLE')
            WHEN declared_type = 'string' THEN column_type = 'VARCHAR'
            ELSE false END AS type_fits
FROM counted FULL JOIN described USING (table_name, column_name)
