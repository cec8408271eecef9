WITH first_months AS (SELECT DISTINCT year(file_month)::INT AS year, month(file_month)::INT AS month FROM raw_rows),
rebuilt AS (SELECT year, month FROM resent_files WHERE loadable),
actions AS (
    SELECT 1 AS sync_no, *, 'copied' AS action FROM first_months
    UNION ALL SELECT 2, *, 'kept' FROM (FROM first_months EXCEPT FROM rebuilt)
    UNION ALL SELECT 2, *, 'replaced' FROM (FROM first_months INTERSECT FROM rebuilt)
    UNION ALL SELECT 2, *, 'copied' FROM (FROM rebuilt EXCEPT FROM first_months)
    UNION ALL SELECT 3, *, 'kept' FROM (FROM first_months UNION FROM rebuilt)
),
served AS (
    SELECT 1 AS sync_no, year, month, pu_location_id, total, 1 AS present FROM exact_trips
    UNION ALL
    SELECT unnest([2, 3]), year, month, pu_location_id, total, 1 FROM exact_trips ANTI JOIN rebuilt USING (year, month)
    UNION ALL
    SELECT unnest([2, 3]), year, month, PULocationID, total, 1
    FROM resent_rows SEMI JOIN rebuilt USING (year, month) WHERE kept
)
SELECT
    sync_no, year, month, action,
    count(present) AS trips, count(LocationID) AS zoned_trips, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM actions LEFT JOIN served USING (sync_no, year, month) LEFT JOIN zone_lookup ON LocationID = pu_location_id
GROUP BY ALL
