SELECT page_id, min(obs_idx) AS first_idx, dataset, geo, time_period, count(*) AS copies,
       min(obs_value_niveau) AS low_value, max(obs_value_niveau) AS high_value
FROM raw_cube_ingest
GROUP BY page_id, dataset, geo, time_period, age, sex, pcs, educ, empsta_enq, freq, rp_measure,
         filosofi_measure, tph_fiscal, unit_measure
HAVING copies > 1
