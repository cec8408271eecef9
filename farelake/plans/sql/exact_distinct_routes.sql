SELECT
    CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
    year, month, count(*) AS trips, count(DISTINCT (pu_location_id, do_location_id)) AS routes,
    count(DISTINCT (pu_location_id, do_location_id, pickup::DATE)) AS route_days
FROM valid_trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY ROLLUP (year, month)
