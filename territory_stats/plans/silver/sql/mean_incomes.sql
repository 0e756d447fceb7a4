SELECT code_departement, annee, avg(revenu_moyen) AS income
FROM income_by_department GROUP BY ALL
