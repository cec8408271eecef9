SELECT
    source_file, tpep_pickup_datetime, total_amount,
    CASE
        WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
        WHEN tpep_pickup_datetime < file_month THEN 'before_month'
        ELSE 'after_month'
    END AS reason,
    date_diff('month', file_month, date_trunc('month', tpep_pickup_datetime))::INT AS months_off,
    EXISTS (
        FROM kept_rows AS kept
        WHERE kept.tpep_pickup_datetime = stray.tpep_pickup_datetime
            AND kept.tpep_dropoff_datetime IS NOT DISTINCT FROM stray.tpep_dropoff_datetime
            AND kept.PULocationID IS NOT DISTINCT FROM stray.PULocationID
            AND kept.DOLocationID IS NOT DISTINCT FROM stray.DOLocationID
            AND kept.total_amount IS NOT DISTINCT FROM stray.total_amount
    ) AS in_lake
FROM raw_rows AS stray
WHERE date_trunc('month', tpep_pickup_datetime) IS DISTINCT FROM file_month
