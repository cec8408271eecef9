SELECT zone_lookup.Borough AS borough, zone_lookup.Zone AS zone, count(*) AS trips
FROM valid_trips JOIN zone_lookup ON LocationID = pu_location_id
WHERE (year, month) = (2024, 1)
GROUP BY ALL ORDER BY trips DESC, borough NULLS LAST, zone NULLS LAST LIMIT 10
