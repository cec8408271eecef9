SELECT year, month, count(*) AS trips FROM valid_trips GROUP BY year, month ORDER BY year, month
