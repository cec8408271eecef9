SELECT year, round((100 * avg(tip_amount / fare_amount))::DECIMAL(38, 10), 1)::DOUBLE AS tip_pct
FROM valid_trips WHERE payment_type = 1 AND fare > 0 GROUP BY year ORDER BY year
