SELECT * FROM crime_revisions
