WITH deciding AS (
    SELECT sheet_id, row_idx, bool_or(is_newest) AS decides FROM quarter_cells GROUP BY ALL
), cube_jobs(dataset, job_name, bands) AS (
    VALUES ('DS_RP_POPULATION_COMP', 'age_structure', ['Y15T24', 'Y25T54', 'Y_GE55']),
           ('DS_RP_EMPLOI_LR_PRINC', 'labour_status', ['Y15T24', 'Y25T54', 'Y55T64']),
           ('DS_FILOSOFI_MEN_TP_NIVVIE', 'income_by_department', NULL)
), observed AS (
    SELECT job_name, page_id, fetched_at, string_split(fields ->> 'GEO', '-') AS geo,
           fields ->> 'TIME_PERIOD' AS period,
           CASE WHEN bands IS NOT NULL THEN fields ->> 'AGE' END AS band,
           CASE WHEN job_name = 'labour_status' THEN fields ->> 'EMPSTA_ENQ' END AS status,
           len(geo) = 3 AND geo[2] = 'DEP' AND CASE job_name
               WHEN 'age_structure'
               THEN (fields ->> 'SEX') = '_T' AND (fields ->> 'PCS') = '_T' AND band IN bands
               WHEN 'labour_status'
               THEN (fields ->> 'SEX') = '_T' AND (fields ->> 'EDUC') = '_T' AND band IN bands
                    AND status IN ('1', '31', '33', '35', '36')
               ELSE (fields ->> 'FILOSOFI_MEASURE') = 'MED_SL' AND (fields ->> 'TPH_FISCAL') = '_T'
                    AND (fields ->> 'UNIT_MEASURE') = 'EUR_YR' END AS asked_for
    FROM page_observations JOIN cube_jobs USING (dataset)
), fates(job_name, fate) AS (
    SELECT 'crime_by_department', if(code_departement IS NULL OR annee IS NULL, 'invalid', 'used')
    FROM crime_stats
    UNION ALL
    SELECT 'presidential_candidates',
           CASE WHEN regexp_matches(id_election, '\d{4}_pres_t[12]') THEN 'used'
                WHEN regexp_matches(id_election, 'pres_t[12]') THEN 'invalid' ELSE 'filtered' END
    FROM election_results
    UNION ALL
    SELECT 'unemployment_by_department',
           CASE WHEN row_idx < 4 OR row_idx >= record_count - 4 THEN 'filtered'
                WHEN decides IS NULL THEN 'invalid' WHEN decides THEN 'used' ELSE 'superseded' END
    FROM sheet_records LEFT JOIN deciding USING (sheet_id, row_idx)
    WHERE sheet_name = 'Département'
    UNION ALL
    SELECT job_name,
           CASE WHEN asked_for IS NOT TRUE THEN 'filtered'
                WHEN regexp_full_match(period, '\d{4}') IS NOT TRUE THEN 'invalid'
                WHEN rank() OVER cell > 1 THEN 'superseded'
                WHEN band IS NOT NULL AND count(*) OVER cell > 1 THEN 'repeated' ELSE 'used' END
    FROM observed
    WINDOW cell AS (PARTITION BY job_name, asked_for, geo[3], period, band, status
                    ORDER BY fetched_at DESC, page_id DESC)
)
SELECT job_name, fate, count(*) AS raw_rows FROM fates GROUP BY ALL
