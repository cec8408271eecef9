SELECT year, month, count(*) AS num_rows, min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM exact_trips GROUP BY ALL
