WITH first_load AS (SELECT year, month, count(*) AS trips FROM lake_trips GROUP BY ALL),
rebuild AS (SELECT year, month, count(*) FILTER (kept) AS trips FROM resent_rows GROUP BY ALL)
SELECT
    year, month, first_load.trips IS NOT NULL AS rolled_back,
    rebuild.trips AS rebuilt_trips, coalesce(first_load.trips, rebuild.trips) AS trips
FROM resent_files JOIN rebuild USING (year, month) LEFT JOIN first_load USING (year, month)
WHERE loadable
