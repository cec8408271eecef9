SELECT
    LocationID::INT AS location_id, zone_lookup.Borough AS borough, zone_lookup.Zone AS zone, service_zone,
    (SELECT count(*) FROM lake_trips WHERE pu_location_id = LocationID) AS pickups,
    (SELECT count(*) FROM lake_trips WHERE do_location_id = LocationID) AS dropoffs
FROM zone_lookup WHERE LocationID >= 263
