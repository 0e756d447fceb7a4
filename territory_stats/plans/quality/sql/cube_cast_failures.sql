SELECT page_id, obs_idx, 'TIME_PERIOD' AS field_name, dataset, time_period AS raw_text
FROM raw_cube_ingest WHERE regexp_full_match(time_period, '\d{4}') IS NOT TRUE
UNION ALL
SELECT page_id, obs_idx, 'GEO', dataset, geo
FROM raw_cube_ingest WHERE len(string_split(geo, '-')) IS DISTINCT FROM 3
UNION ALL
SELECT page_id, obs_idx, 'OBS_VALUE_NIVEAU', dataset, value_text
FROM page_observations WHERE value_type = 'VARCHAR' AND value IS NULL
