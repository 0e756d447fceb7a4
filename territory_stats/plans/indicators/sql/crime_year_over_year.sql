SELECT code_departement, indicateur, own.annee, own.nombre,
       max(other.nombre) FILTER (other.annee = own.annee - 1) AS previous_nombre,
       (own.nombre - previous_nombre) / nullif(previous_nombre, 0) AS growth,
       coalesce(bool_and(own.nombre > other.nombre) FILTER (other.annee < own.annee), false)
           AS is_record
FROM usable_figures AS own JOIN usable_figures AS other USING (code_departement, indicateur)
GROUP BY code_departement, indicateur, own.annee, own.nombre
