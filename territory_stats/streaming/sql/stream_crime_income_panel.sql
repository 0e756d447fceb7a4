SELECT code_departement, annee, delinquance_nombre AS crime_count,
       delinquance_taux_pour_mille AS crime_rate, income
FROM crime_by_department FULL JOIN mean_incomes USING (code_departement, annee)
