SELECT
    side, location_id, count(*) AS trips, sum(total)::DOUBLE AS revenue,
    min(pickup) AS first_seen, max(pickup) AS last_seen
FROM (
    SELECT 'pickup' AS side, pu_location_id AS location_id, total, pickup FROM valid_trips
    UNION ALL SELECT 'dropoff', do_location_id, total, pickup FROM valid_trips
)
ANTI JOIN zone_lookup ON LocationID = location_id
GROUP BY ALL
