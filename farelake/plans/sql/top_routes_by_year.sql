WITH ranked AS (
    SELECT
        year,
        row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, pu_location_id, do_location_id)::INT AS place,
        pu_location_id, do_location_id, origin.Zone AS pickup_zone, destination.Zone AS dropoff_zone,
        count(*) AS trips, sum(total)::DOUBLE AS revenue
    FROM valid_trips
    JOIN zone_lookup AS origin ON origin.LocationID = pu_location_id
    JOIN zone_lookup AS destination ON destination.LocationID = do_location_id
    GROUP BY year, pu_location_id, do_location_id, origin.Zone, destination.Zone
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM ranked) AS earlier USING (year, pu_location_id, do_location_id)
WHERE ranked.place <= 10
