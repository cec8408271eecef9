SELECT
    replace(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS pickup_time,
    zone_lookup.Zone AS zone, passenger_count, total_amount, is_suspect
FROM lake_trips LEFT JOIN zone_lookup ON LocationID = pu_location_id
