SELECT
    year, count(*) AS trips,
    sign(sum(miles)) * ((abs(sum(miles) * 200)::HUGEINT + count(*)) // (2 * count(*))) / 100 AS mean_distance,
    sign(sum(total)) * ((abs(sum(total) * 200)::HUGEINT + count(*)) // (2 * count(*))) / 100 AS mean_total
FROM valid_trips WHERE month = 4 AND year IN (2019, 2020, 2025) GROUP BY year ORDER BY year
