SELECT * EXCLUDE (status_code) FROM labour_bands
