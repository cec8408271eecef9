SELECT
    tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
    origin.Borough AS pickup_borough, origin.Zone AS pickup_zone,
    destination.Borough AS dropoff_borough, destination.Zone AS dropoff_zone, trip_distance, total_amount
FROM valid_trips
JOIN zone_lookup AS origin ON origin.LocationID = pu_location_id
JOIN zone_lookup AS destination ON destination.LocationID = do_location_id
