SELECT dataset, string_split(geo, '-')[1] AS vintage, string_split(geo, '-')[2] AS geo_level,
       count(*) AS observations
FROM raw_cube_ingest GROUP BY ALL
