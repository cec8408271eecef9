SELECT pu_location_id, do_location_id, list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds
FROM timed_trips WHERE pu_location_id <> do_location_id
GROUP BY pu_location_id, do_location_id HAVING count(*) >= 3
