SELECT
    year, hour(pickup)::INT AS hour, count(*) AS trips,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds,
    sum(miles)::DOUBLE * 3600 / sum(seconds) AS speed_mph
FROM timed_trips GROUP BY year, hour(pickup)
