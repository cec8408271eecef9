SELECT year, count(*) AS trips, sum(total)::DOUBLE AS revenue,
    round(sum(total) * 0.000001, 1)::DOUBLE AS revenue_millions
FROM valid_trips GROUP BY year ORDER BY year
