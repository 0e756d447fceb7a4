SELECT page_id, obs_idx, geo, time_period, sex, age, obs_value_niveau AS obs_value
FROM raw_cube_ingest
WHERE dataset = 'DS_RP_POPULATION_COMP' AND sex IN ('F', 'M') AND pcs = '_T'
  AND regexp_full_match(geo, '[^-]*-DEP-[^-]*')
