WITH held(job_name, code_departement) AS (
    SELECT 'crime_by_department', code_departement FROM crime_by_department
    UNION SELECT 'unemployment_by_department', code_departement FROM unemployment_by_department
    UNION SELECT 'age_structure', code_departement FROM age_structure
    UNION SELECT 'income_by_department', code_departement FROM income_by_department
    UNION SELECT 'presidential_candidates', code_departement FROM presidential_candidates
    UNION SELECT 'labour_status', code_departement FROM labour_status
), codes AS (
    SELECT code_departement, list(job_name) AS jobs
    FROM held WHERE code_departement IS NOT NULL GROUP BY ALL
), named AS (
    SELECT sheet_name, area_code, last(area_label ORDER BY published_at, sheet_id, row_idx) AS label
    FROM headed_records WHERE trim(written_code, ' ') <> '' AND trim(area_label, ' ') <> ''
    GROUP BY ALL
)
SELECT code_departement, department.label AS department_label, code_region,
       region.label AS region_label,
       [job FOR job IN ['age_structure', 'crime_by_department', 'income_by_department',
                        'labour_status', 'presidential_candidates', 'unemployment_by_department']
        IF job NOT IN jobs] AS missing_from
FROM codes LEFT JOIN department_regions USING (code_departement)
LEFT JOIN named AS department
  ON department.sheet_name = 'Département' AND department.area_code = code_departement
LEFT JOIN named AS region ON region.sheet_name = 'Région' AND region.area_code = code_region
