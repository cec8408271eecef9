WITH counts AS (
    SELECT
        source_file, count(*) AS file_rows,
        count(*) FILTER (date_trunc('month', tpep_pickup_datetime) IS DISTINCT FROM file_month) AS out_of_period,
        count(*) FILTER (trip_distance <= 0) AS no_distance,
        count(*) FILTER (trip_distance > 100) AS long_distance,
        count(*) FILTER (total_amount > 1000) AS high_total,
        count(*) FILTER (passenger_count = 0) AS zero_passengers,
        count(*) FILTER (total_amount < 0) AS negative_total,
        count(*) FILTER (payment_type = 0) AS flexible_fare,
        count(*) FILTER (list_has_any([PULocationID, DOLocationID], [264, 265])) AS special_zone
    FROM raw_rows GROUP BY source_file
)
SELECT source_file, rule, CASE
    WHEN rule = 'out_of_period' THEN 'discard'
    WHEN rule IN ('no_distance', 'long_distance', 'high_total') THEN 'flag'
    WHEN rule = 'zero_passengers' THEN 'nullify'
    ELSE 'keep'
END AS decision, hits, 100 * hits / file_rows AS hit_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source_file, file_rows)) INTO NAME rule VALUE hits)
