WITH charged AS (FROM valid_trips WHERE fare > 0),
routes AS (
    SELECT pu_location_id, do_location_id, count(*) AS route_trips,
        list(fare ORDER BY fare)[(count(*) + 1) // 2] AS middle
    FROM charged GROUP BY pu_location_id, do_location_id
)
SELECT tpep_pickup_datetime, pu_location_id, do_location_id, fare_amount, middle::DOUBLE AS median_fare, route_trips
FROM charged JOIN routes USING (pu_location_id, do_location_id)
WHERE route_trips >= 5 AND fare > 3 * middle
