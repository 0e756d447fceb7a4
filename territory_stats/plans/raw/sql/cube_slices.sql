WITH requests AS (
    SELECT unnest(json_keys(body)) AS slice_name, unnest(json_extract_string(body, '$.*')) AS text
    FROM metadata_files WHERE file_name = 'slices.json'
), conditions AS (
    SELECT slice_name, split_part(term, '=', 1) AS field, list(split_part(term, '=', 2)) AS accepted
    FROM (SELECT slice_name, unnest(string_split(split_part(text, '?', 2), '&')) AS term
          FROM requests)
    WHERE term <> '' GROUP BY ALL
)
SELECT slice_name, page_id, obs_idx, fields ->> 'GEO' AS geo,
       fields ->> 'TIME_PERIOD' AS time_period, value AS obs_value
FROM requests
JOIN page_observations ON dataset = split_part(text, '?', 1)
LEFT JOIN conditions USING (slice_name)
GROUP BY ALL
HAVING count(field) = count(*) FILTER (list_contains(accepted, CASE
    WHEN field <> 'GEO' THEN fields ->> field
    WHEN len(string_split(fields ->> 'GEO', '-')) = 3 THEN split_part(fields ->> 'GEO', '-', 2)
    END))
