-- The entries of both lookups that have a key.
WITH listed AS (
    SELECT file_name, json_extract(body, '$[*]') AS items
    FROM metadata_files WHERE file_name IN ('families.json', 'statuses.json')
), exploded AS (
    SELECT file_name, file_name = 'families.json' AS is_family, unnest(items) AS item,
           (generate_subscripts(items, 1) - 1)::INT AS entry_idx
    FROM listed
)
SELECT file_name, entry_idx,
       item ->> if(is_family, 'nom', 'EMPSTA_ENQ') AS written_key,
       strip_accents(lower(written_key)) AS lookup_key,
       item ->> if(is_family, 'famille_politique', 'Statut_emploi') AS label
FROM exploded WHERE written_key IS NOT NULL
