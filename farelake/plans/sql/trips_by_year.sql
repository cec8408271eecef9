SELECT year, count(*) AS trips FROM valid_trips GROUP BY year ORDER BY year
