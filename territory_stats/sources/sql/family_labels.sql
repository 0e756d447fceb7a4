SELECT lookup_key, label AS famille_politique
FROM lookup_last_entry WHERE file_name = 'families.json'
