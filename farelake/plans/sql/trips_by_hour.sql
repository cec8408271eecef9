SELECT hour(pickup)::INT AS hour, count(*) AS trips
FROM valid_trips WHERE (year, month) = (2020, 4) GROUP BY ALL ORDER BY ALL
