SELECT page_id, obs_idx, dataset,
       fields ->> 'GEO' AS geo, fields ->> 'TIME_PERIOD' AS time_period, fields ->> 'AGE' AS age,
       fields ->> 'SEX' AS sex, fields ->> 'PCS' AS pcs, fields ->> 'EDUC' AS educ,
       fields ->> 'EMPSTA_ENQ' AS empsta_enq, fields ->> 'FREQ' AS freq,
       fields ->> 'RP_MEASURE' AS rp_measure, fields ->> 'FILOSOFI_MEASURE' AS filosofi_measure,
       fields ->> 'TPH_FISCAL' AS tph_fiscal, fields ->> 'UNIT_MEASURE' AS unit_measure,
       fields ->> 'OBS_STATUS' AS obs_status, value AS obs_value_niveau
FROM page_observations
