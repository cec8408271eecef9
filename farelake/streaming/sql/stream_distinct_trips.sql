SELECT DISTINCT * FROM lake_trips
