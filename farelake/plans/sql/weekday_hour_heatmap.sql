SELECT dayofweek(pickup)::INT AS weekday, hour(pickup)::INT AS hour, count(*) AS trips
FROM valid_trips WHERE (year, month) = (2025, 3) GROUP BY ALL ORDER BY ALL
