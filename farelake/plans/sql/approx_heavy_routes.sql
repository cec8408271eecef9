SELECT pu_location_id, do_location_id, count(*) AS estimated_trips, sum(count(*)) OVER ()::BIGINT AS total_trips
FROM valid_trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id
QUALIFY 1000 * estimated_trips >= total_trips
