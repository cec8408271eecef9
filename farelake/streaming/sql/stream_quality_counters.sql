SELECT
    year(file_month)::INT AS year, month(file_month)::INT AS month, VendorID::INT AS vendor_id,
    count(*) AS rows_read, count(*) FILTER (NOT kept) AS rows_discarded,
    count(*) FILTER (kept AND (trip_distance <= 0 OR trip_distance > 100 OR total_amount > 1000)) AS rows_suspect,
    20 * (rows_discarded + rows_suspect) > rows_read AS alert
FROM (SELECT *, date_trunc('month', tpep_pickup_datetime) IS NOT DISTINCT FROM file_month AS kept FROM raw_rows)
GROUP BY file_month, VendorID
