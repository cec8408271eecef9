WITH judged AS (
    SELECT
        year(file_month)::INT AS year,
        coalesce(total_amount::DECIMAL(18, 2), 0) AS total, coalesce(trip_distance::DECIMAL(18, 2), 0) AS distance,
        date_trunc('month', tpep_pickup_datetime) = file_month
            AND trip_distance > 0 AND trip_distance <= 100 AND total_amount <= 1000 AS valid,
        unnest([
            {rule: 'out_of_period', decision: 'discard',
                hit: date_trunc('month', tpep_pickup_datetime) IS DISTINCT FROM file_month},
            {rule: 'no_distance', decision: 'flag', hit: trip_distance <= 0},
            {rule: 'long_distance', decision: 'flag', hit: trip_distance > 100},
            {rule: 'high_total', decision: 'flag', hit: total_amount > 1000},
            {rule: 'zero_passengers', decision: 'nullify', hit: passenger_count = 0},
            {rule: 'negative_total', decision: 'keep', hit: total_amount < 0},
            {rule: 'flexible_fare', decision: 'keep', hit: payment_type = 0},
            {rule: 'special_zone', decision: 'keep', hit: list_has_any([PULocationID, DOLocationID], [264, 265])}
        ], recursive := true)
    FROM raw_rows
)
SELECT
    year, rule, decision, count(*) FILTER (hit) AS hits,
    coalesce(sum(total) FILTER (hit), 0)::DOUBLE AS revenue, coalesce(sum(distance) FILTER (hit), 0)::DOUBLE AS miles,
    100 * hits / count(*) AS hits_pct,
    100 * revenue / nullif(sum(total), 0)::DOUBLE AS revenue_pct,
    100 * miles / nullif(sum(distance), 0)::DOUBLE AS miles_pct,
    100 * count(*) FILTER (hit AND valid) / nullif(count(*) FILTER (valid), 0) AS valid_hits_pct,
    100 * sum(if(hit AND valid, total, 0))::DOUBLE / nullif(sum(total) FILTER (valid), 0)::DOUBLE AS valid_revenue_pct,
    100 * sum(if(hit AND valid, distance, 0))::DOUBLE / sum(distance) FILTER (valid)::DOUBLE AS valid_miles_pct
FROM judged GROUP BY year, rule, decision
