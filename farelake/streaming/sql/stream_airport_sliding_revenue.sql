SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, airport,
    count(*) AS pickups, sum(total)::DOUBLE AS revenue
FROM (
    SELECT zone_lookup.Zone AS airport, total,
        time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM valid_trips JOIN zone_lookup ON LocationID = pu_location_id
    WHERE airport IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
)
GROUP BY window_start, airport
