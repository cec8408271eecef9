WITH spans AS (
    SELECT *, year = 2025 AS later, seconds BETWEEN 60 AND 10800 AS timed
    FROM valid_trips JOIN zone_lookup ON LocationID = pu_location_id
    WHERE year IN (2024, 2025) AND dayofyear(pickup) >= 5
)
SELECT
    pu_location_id AS location_id,
    count(*) FILTER (NOT later) AS trips_before,
    count(*) FILTER (later) AS trips_after,
    count(*) FILTER (later AND cbd_congestion_fee > 0) / nullif(trips_after, 0) AS charged_share,
    coalesce(sum(cbd_congestion_fee::DECIMAL(18, 2)) FILTER (later), 0)::DOUBLE AS fee_revenue,
    3600 * sum(trip_distance) FILTER (timed AND NOT later)
        / sum(seconds) FILTER (timed AND NOT later) AS speed_before,
    3600 * sum(trip_distance) FILTER (timed AND later) / sum(seconds) FILTER (timed AND later) AS speed_after
FROM spans GROUP BY pu_location_id
