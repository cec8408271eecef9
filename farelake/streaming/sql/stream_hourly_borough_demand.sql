SELECT
    date_trunc('hour', pickup) AS window_start, zone_lookup.Borough AS borough,
    count(*) AS trips, sum(total)::DOUBLE AS revenue
FROM valid_trips JOIN zone_lookup ON LocationID = pu_location_id GROUP BY ALL
