WITH stored AS (
    SELECT 1 AS job, code_departement, annee FROM crime_by_department
    UNION ALL SELECT 2, code_departement, annee FROM unemployment_by_department
    UNION ALL SELECT 3, code_departement, annee FROM age_structure
    UNION ALL SELECT 4, code_departement, annee FROM income_by_department
    UNION ALL SELECT 5, code_departement, annee FROM presidential_candidates
    UNION ALL SELECT 6, code_departement, annee FROM labour_status
), jobs(job, job_name) AS (
    VALUES (1, 'crime_by_department'), (2, 'unemployment_by_department'), (3, 'age_structure'),
           (4, 'income_by_department'), (5, 'presidential_candidates'), (6, 'labour_status')
)
SELECT job_name, count(annee) AS row_count, count(DISTINCT code_departement) AS departments,
       min(annee) AS first_year, max(annee) AS last_year
FROM jobs LEFT JOIN stored USING (job) GROUP BY ALL
