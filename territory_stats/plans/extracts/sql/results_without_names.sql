SELECT * EXCLUDE (
    nom, prenom, liste, libelle_abrege_liste, libelle_etendu_liste, nom_tete_liste, binome)
FROM election_results
