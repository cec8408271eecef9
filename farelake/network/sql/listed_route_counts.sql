SELECT pu_location_id, do_location_id, count(*) AS trips
FROM valid_trips
WHERE pu_location_id IN (SELECT LocationID FROM zone_lookup) AND do_location_id IN (SELECT LocationID FROM zone_lookup)
GROUP BY ALL
