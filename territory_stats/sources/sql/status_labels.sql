SELECT lookup_key, label AS statut_emploi
FROM lookup_last_entry WHERE file_name = 'statuses.json'
