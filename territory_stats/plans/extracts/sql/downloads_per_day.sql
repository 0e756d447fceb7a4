SELECT dataset, fetched_at::DATE AS fetched_on, count(*) AS observations,
       count(DISTINCT page_id) AS pages
FROM page_observations GROUP BY ALL
