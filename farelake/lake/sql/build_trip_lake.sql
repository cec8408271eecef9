SELECT * FROM lake_trips
