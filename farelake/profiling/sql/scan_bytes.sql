WITH needs AS (
    SELECT
        feed, file_path, compressed_bytes,
        column_name = 'is_suspect' AS trips_by_year,
        column_name IN ('is_suspect', 'total_amount') AS revenue_by_year,
        column_name IN ('is_suspect', 'pu_location_id') AND year = 2024 AND month = 1 AS top_pickup_zones,
        column_name IN ('is_suspect', 'trip_distance', 'total_amount')
            AND month = 4 AND year IN (2019, 2020, 2025) AS same_month_across_years
    FROM lake_chunks
)
SELECT
    feed, report, count(DISTINCT file_path) FILTER (needed) AS files, count(*) FILTER (needed) AS chunks,
    coalesce(sum(compressed_bytes) FILTER (needed), 0)::BIGINT AS bytes_read
FROM needs
UNPIVOT (needed FOR report IN (trips_by_year, revenue_by_year, top_pickup_zones, same_month_across_years))
GROUP BY feed, report
