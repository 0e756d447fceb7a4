SELECT annee, indicateur, area_level, area_code, count(*) AS departments,
       sum(nombre)::BIGINT AS nombre, sum(insee_pop)::BIGINT AS population,
       1000 * sum(nombre) / sum(insee_pop) AS rate
FROM (SELECT *, unnest(['department', 'region', 'nation']) AS area_level,
             unnest([code_departement, coalesce(code_region, 'unknown'), 'all']) AS area_code
      FROM usable_figures LEFT JOIN department_regions USING (code_departement))
GROUP BY ALL
