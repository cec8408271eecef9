SELECT
    source_file, count(*) AS row_count,
    count(*) FILTER (date_trunc('month', tpep_pickup_datetime) <> file_month) AS out_of_period,
    count(*) - count(tpep_pickup_datetime) AS null_pickups,
    min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM raw_rows GROUP BY source_file
