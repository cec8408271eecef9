SELECT
    month, count(*) AS trips,
    sign(sum(fee)) * ((abs(sum(fee) * 200)::HUGEINT + count(fee)) // (2 * count(fee))) / 100 AS mean_fee
FROM (SELECT month, cbd_congestion_fee::DECIMAL(18, 2) AS fee FROM valid_trips WHERE year = 2025)
GROUP BY month ORDER BY month
