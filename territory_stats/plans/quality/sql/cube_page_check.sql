WITH judged AS (
    SELECT page_id, dataset,
           CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
                WHEN json_type(body, '$.observations') IS DISTINCT FROM 'ARRAY'
                THEN 'no_observations'
                WHEN (body ->> '$.identifier') IS NULL OR (body ->> '$.title.fr') IS NULL
                THEN 'no_heading'
                ELSE 'ok' END AS verdict,
           (SELECT min(earlier.page_id) FROM cube_pages AS earlier
            WHERE earlier.dataset = page.dataset AND earlier.body = page.body
              AND earlier.page_id < page.page_id) AS copy_of
    FROM cube_pages AS page
)
SELECT page_id, dataset, verdict,
       if(verdict IN ('ok', 'no_heading'), count(obs_idx), NULL) AS observations,
       observations - count(value_text) AS without_value, copy_of
FROM judged LEFT JOIN page_observations USING (page_id, dataset)
GROUP BY page_id, dataset, verdict, copy_of
