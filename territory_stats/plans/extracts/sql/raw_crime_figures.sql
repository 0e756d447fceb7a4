SELECT * FROM crime_stats
