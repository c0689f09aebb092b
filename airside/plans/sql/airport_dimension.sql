SELECT * FROM airports WHERE elevation_ft IS NOT NULL
