SELECT * FROM labour_bands
