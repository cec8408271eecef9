SELECT
    pu_location_id, count(*) AS trips, sum(total)::DOUBLE AS revenue, min(pickup) AS first_pickup,
    max(pickup) AS last_pickup, first(total_amount ORDER BY pickup DESC, total DESC) AS last_total
FROM valid_trips WHERE pu_location_id IS NOT NULL GROUP BY ALL
