WITH missed AS (
    SELECT candidate, count(*) AS result_rows, count(DISTINCT code_departement) AS departments
    FROM presidential_rows ANTI JOIN family_labels ON lookup_key = candidate
    WHERE candidate IS NOT NULL GROUP BY ALL
), compared AS (
    -- levenshtein counts bytes here, so each character of a pair is first given a single byte.
    SELECT missed.*, lookup_key AS nearest_key,
           array_to_string(list_distinct(string_split(candidate || lookup_key, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM missed LEFT JOIN family_labels ON true
)
SELECT candidate, result_rows, departments, nearest_key,
       levenshtein(translate(candidate, letters, bytes),
                   translate(nearest_key, letters, bytes))::INT
           AS edit_distance
FROM compared
QUALIFY row_number() OVER (PARTITION BY candidate ORDER BY edit_distance, nearest_key) = 1
