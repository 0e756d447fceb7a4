SELECT file_name, lookup_key, last(label ORDER BY entry_idx) AS label, max(entry_idx) AS entry_idx,
       count(*)::INT AS entries, count(DISTINCT label) > 1 AS conflicting
FROM lookup_entries GROUP BY ALL
