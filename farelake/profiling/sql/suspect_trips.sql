SELECT
    year, month,
    row_number() OVER (PARTITION BY year, month ORDER BY miles DESC NULLS LAST, total DESC NULLS LAST)::INT AS place,
    trip_distance, total_amount,
    CASE WHEN miles <= 0 THEN 'no_distance' WHEN miles > 100 THEN 'long_distance' ELSE 'high_total' END AS reason,
    count(*) OVER (PARTITION BY year, month) AS period_suspects
FROM exact_trips WHERE is_suspect
QUALIFY place <= 20
