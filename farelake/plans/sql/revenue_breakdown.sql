WITH totals AS (
    SELECT
        CASE grouping(year, payment_type) WHEN 0 THEN 'payment' WHEN 1 THEN 'year' ELSE 'all' END AS level,
        year, payment_type, count(*) AS trips,
        coalesce(sum(total) FILTER (total > 0), 0)::DOUBLE AS charges,
        coalesce(sum(total) FILTER (total < 0), 0)::DOUBLE AS refunds,
        coalesce(sum(total), 0)::DOUBLE AS net_revenue,
        coalesce(sum(fare), 0)::DOUBLE AS fares,
        coalesce(sum(tip_amount::DECIMAL(18, 2)), 0)::DOUBLE AS tips,
        coalesce(sum(tolls_amount::DECIMAL(18, 2)), 0)::DOUBLE AS tolls,
        coalesce(sum(
            list_sum([congestion_surcharge, airport_fee, cbd_congestion_fee])::DECIMAL(18, 2)
        ), 0)::DOUBLE AS fees
    FROM valid_trips GROUP BY ROLLUP (year, payment_type)
)
SELECT level, year, payment_type, code_label AS payment_label, totals.* EXCLUDE (level, year, payment_type)
FROM totals LEFT JOIN code_labels ON field_name = 'payment_type' AND code = payment_type
