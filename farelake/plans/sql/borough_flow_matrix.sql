SELECT
    year, origin.Borough AS pickup_borough, destination.Borough AS dropoff_borough, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY year, origin.Borough) AS share,
    avg(total) AS mean_total, avg(miles) AS mean_distance
FROM valid_trips
JOIN zone_lookup AS origin ON origin.LocationID = pu_location_id
JOIN zone_lookup AS destination ON destination.LocationID = do_location_id
GROUP BY year, origin.Borough, destination.Borough
