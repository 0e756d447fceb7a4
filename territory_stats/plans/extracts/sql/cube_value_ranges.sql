SELECT dataset, time_period, count(*) AS observations, count(obs_value_niveau) AS numbers,
       min(obs_value_niveau) AS low_value, max(obs_value_niveau) AS high_value
FROM raw_cube_ingest GROUP BY ALL
