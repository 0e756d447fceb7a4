SELECT code_departement, election_year - 1 AS annee, tour AS president_sortant_tour,
       nom || ' ' || prenom AS president_sortant_candidat,
       famille_politique AS president_sortant_famille_politique
FROM presidential_rows
GROUP BY code_departement, election_year, tour, nom, prenom, famille_politique
