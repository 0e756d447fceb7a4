"""Join keys and ordering columns shared across tables."""

CODE = "code_departement"
DEPARTMENT_YEAR_KEY = [CODE, "annee"]
CRIME_RECORD_KEY = [CODE, "annee", "indicateur"]

# An election round is one round of a presidential election; a contest is a round in one department.
ELECTION_ROUND_KEY = ["election_year", "tour"]
CONTEST_KEY = [CODE, *ELECTION_ROUND_KEY]

# Columns that order source versions by recency: timestamp first, then ID as a tie-breaker.
PAGE_RECENCY = ["fetched_at", "page_id"]
SHEET_RECENCY = ["published_at", "sheet_id"]
REVISION_RECENCY = ["published_at", "revision_id"]
