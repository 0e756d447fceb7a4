"""DDL schemas for the input tables."""

# Usually one row per department, year and offence type.
CRIME_STATS = """
    code_departement string, code_region string, annee int, indicateur string,
    unite_de_compte string, nombre bigint, taux_pour_mille double, insee_pop bigint,
    insee_pop_millesime int, insee_log bigint, insee_log_millesime int
"""

# One row per election round, polling station and candidate or list.
ELECTION_RESULTS = """
    id_election string, id_brut_miom string, code_departement string, code_commune string,
    code_bv string, no_panneau int, voix bigint, ratio_voix_inscrits double,
    ratio_voix_exprimes double, nuance string, sexe string, nom string, prenom string,
    liste string, libelle_abrege_liste string, libelle_etendu_liste string,
    nom_tete_liste string, binome string, reported_at timestamp_ntz
"""

# One row per ingested revision, page or sheet. IDs increase in arrival order.
CRIME_REVISIONS = (
    f"revision_id bigint, published_at timestamp_ntz, withdrawn boolean,{CRIME_STATS}"
)
CUBE_PAGES = "page_id bigint, dataset string, fetched_at timestamp_ntz, body string"
REPORT_SHEETS = """
    sheet_id bigint, file_name string, sheet_name string, published_at timestamp_ntz,
    csv_text string
"""

# One row per manually maintained JSON document.
METADATA_FILES = "file_name string, body string"
