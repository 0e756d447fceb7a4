SELECT annee, indicateur,
       row_number() OVER (PARTITION BY annee, indicateur ORDER BY rate DESC, code_departement)::INT
           AS place,
       code_departement, nombre, rate
FROM usable_figures QUALIFY place <= 10
