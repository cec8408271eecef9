SELECT
    year, zone_lookup.Zone AS airport, count(*) AS pickups,
    sign(sum(total)) * ((abs(sum(total) * 200)::HUGEINT + count(*)) // (2 * count(*))) / 100 AS mean_total
FROM valid_trips JOIN zone_lookup ON LocationID = pu_location_id
WHERE airport IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
GROUP BY year, airport ORDER BY year, pickups DESC, airport
