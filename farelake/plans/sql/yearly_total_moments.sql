SELECT year, count(*) AS trips, sum(total)::DOUBLE AS revenue, sum(total_amount * total_amount) AS squares
FROM valid_trips GROUP BY year
