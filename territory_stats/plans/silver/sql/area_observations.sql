-- The observations of whole populations that have a well-formed area and year.
SELECT dataset, page_id, fetched_at, value,
       split_part(fields ->> 'GEO', '-', 2) AS geo_level,
       split_part(fields ->> 'GEO', '-', 3) AS code_departement,
       try_cast(fields ->> 'TIME_PERIOD' AS INT) AS annee,
       CASE WHEN dataset <> 'DS_FILOSOFI_MEN_TP_NIVVIE' THEN fields ->> 'AGE' END AS age_band,
       CASE WHEN dataset = 'DS_RP_EMPLOI_LR_PRINC' THEN fields ->> 'EMPSTA_ENQ' END AS status_code,
       CASE WHEN dataset = 'DS_FILOSOFI_MEN_TP_NIVVIE'
            THEN fields ->> 'FILOSOFI_MEASURE' END AS income_measure
FROM page_observations
WHERE len(string_split(fields ->> 'GEO', '-')) = 3
  AND regexp_full_match(fields ->> 'TIME_PERIOD', '\d{4}')
  AND CASE dataset
      WHEN 'DS_RP_POPULATION_COMP' THEN (fields ->> 'SEX') = '_T' AND (fields ->> 'PCS') = '_T'
      WHEN 'DS_RP_EMPLOI_LR_PRINC' THEN (fields ->> 'SEX') = '_T' AND (fields ->> 'EDUC') = '_T'
      WHEN 'DS_FILOSOFI_MEN_TP_NIVVIE'
      THEN (fields ->> 'TPH_FISCAL') = '_T' AND (fields ->> 'UNIT_MEASURE') = 'EUR_YR' END
