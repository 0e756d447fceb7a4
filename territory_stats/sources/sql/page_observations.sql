-- Every observation of every readable page, with its attributes laid over its dimensions.
WITH readable AS (
    SELECT * FROM cube_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.observations') = 'ARRAY' END
), listed AS (
    SELECT page_id, dataset, fetched_at, json_extract(body, '$.observations[*]') AS items
    FROM readable
), exploded AS (
    SELECT page_id, dataset, fetched_at, unnest(items) AS item,
           (generate_subscripts(items, 1) - 1)::INT AS obs_idx
    FROM listed
)
SELECT page_id, dataset, fetched_at, obs_idx,
       coalesce(nullif(item -> 'attributes', 'null'), '{}') AS attributes,
       json_merge_patch(coalesce(item -> 'dimensions', '{}'), attributes) AS fields,
       json_type(item, '$.measures.OBS_VALUE_NIVEAU.value') AS value_type,
       item ->> '$.measures.OBS_VALUE_NIVEAU.value' AS value_text,
       CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(value_text AS DOUBLE) END AS value
FROM exploded
