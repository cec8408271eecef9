SELECT year, count(*) AS trips, sum(total)::DOUBLE AS revenue FROM valid_trips GROUP BY year ORDER BY year
