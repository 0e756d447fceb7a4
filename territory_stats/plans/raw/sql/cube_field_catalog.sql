SELECT dataset, field_name, fields ->> field_name AS field_value, count(*) AS observations,
       count(attributes ->> field_name) AS from_attributes,
       count(DISTINCT page_id) AS page_count, min(fetched_at) AS first_seen
FROM (SELECT *, unnest(json_keys(fields)) AS field_name FROM page_observations)
WHERE field_value IS NOT NULL GROUP BY ALL
