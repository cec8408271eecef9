SELECT count(*) AS trips FROM valid_trips WHERE (year, month) = (2024, 1)
