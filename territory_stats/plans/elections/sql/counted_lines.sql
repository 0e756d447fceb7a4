SELECT DISTINCT * FROM presidential_rows
WHERE code_departement IS NOT NULL AND candidate IS NOT NULL AND voix >= 0
