WITH split AS (
    SELECT row_number() OVER () AS serial, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT serial, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos
          FROM split)),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT [doc_id]) >= 5),
judged AS (
    SELECT keyed.*, common.key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN common ON keyed.key = common.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY serial, doc_id
