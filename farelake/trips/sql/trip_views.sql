-- The views that the other statements build on. Amounts are decimals in `exact_trips`, so sums are exact.
WITH raw_rows AS (
    SELECT *, strptime(source_file, 'yellow_tripdata_%Y-%m.parquet') AS file_month
    FROM (FROM raw_trips_v1 UNION ALL BY NAME FROM raw_trips_v2 UNION ALL BY NAME FROM raw_trips_v3)
),
kept_rows AS (
    FROM raw_rows
    WHERE tpep_pickup_datetime >= file_month AND tpep_pickup_datetime < file_month + INTERVAL 1 MONTH
),
lake_trips AS (
    SELECT
        tpep_pickup_datetime, tpep_dropoff_datetime,
        PULocationID::INT AS pu_location_id, DOLocationID::INT AS do_location_id,
        CASE WHEN passenger_count <> 0 THEN round_even(passenger_count, 0)::INT END AS passenger_count,
        trip_distance, round_even(RatecodeID, 0)::INT AS ratecode_id, payment_type::INT AS payment_type,
        fare_amount, tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
        NOT (trip_distance > 0 AND trip_distance <= 100 AND total_amount <= 1000) AS is_suspect,
        year(file_month)::INT AS year, month(file_month)::INT AS month
    FROM kept_rows
),
exact_trips AS (
    SELECT
        *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        total_amount::DECIMAL(18, 2) AS total, fare_amount::DECIMAL(18, 2) AS fare,
        trip_distance::DECIMAL(18, 2) AS miles, (epoch_us(dropoff) - epoch_us(pickup)) // 1000000 AS seconds
    FROM lake_trips
),
valid_trips AS (FROM exact_trips WHERE NOT is_suspect),
timed_trips AS (FROM valid_trips WHERE seconds BETWEEN 60 AND 10800),
periods AS (
    SELECT year(first_day)::INT AS year, month(first_day)::INT AS month
    FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS calendar(first_day)
),
resent_rows AS (
    SELECT
        *, source_file[17:20]::INT AS year, source_file[22:23]::INT AS month, total_amount::DECIMAL(18, 2) AS total,
        coalesce(strftime(tpep_pickup_datetime, '%Y-%m') = source_file[17:23], false) AS kept,
        NOT (trip_distance > 0 AND trip_distance <= 100 AND total_amount <= 1000) AS is_suspect
    FROM raw_trips_resent
),
resent_files AS (
    SELECT year, month, NOT bool_or(kept AND (
        greatest(PULocationID, DOLocationID, RatecodeID, payment_type, passenger_count, 0) > 2147483647
        OR least(PULocationID, DOLocationID, RatecodeID, payment_type, passenger_count, 0) < -2147483648
    )) AS loadable
    FROM resent_rows GROUP BY ALL
),
lake_chunks AS (
    SELECT *, split_part(split_part(file_path, '/', -3), '=', 2)::INT AS year,
        split_part(split_part(file_path, '/', -2), '=', 2)::INT AS month
    FROM footer_chunks WHERE file_path LIKE '%.parquet'
),
source_columns AS (FROM footer_fields WHERE num_children IS NULL)
