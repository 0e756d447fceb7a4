WITH by_page AS (
    SELECT code_departement, annee, fetched_at, page_id, max(value) AS income
    FROM area_observations WHERE income_measure = 'MED_SL' AND geo_level = 'DEP' GROUP BY ALL
), readings AS (
    SELECT code_departement, annee, fetched_at, last(income ORDER BY page_id) AS income
    FROM by_page GROUP BY ALL
), starts AS (
    SELECT * FROM readings
    WINDOW history AS (PARTITION BY code_departement, annee ORDER BY fetched_at)
    QUALIFY row_number() OVER history = 1 OR income IS DISTINCT FROM lag(income) OVER history
)
SELECT code_departement, annee, (row_number() OVER history)::INT AS version_no, income,
       fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY code_departement, annee ORDER BY fetched_at)
