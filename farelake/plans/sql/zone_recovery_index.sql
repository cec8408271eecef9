WITH counts AS (SELECT pu_location_id AS id, year, month, count(*) AS n FROM valid_trips GROUP BY ALL)
SELECT
    LocationID::INT AS location_id, periods.year, periods.month, coalesce(now.n, 0) AS trips,
    coalesce(base.n, 0) AS baseline_trips, 100 * trips / base.n AS recovery_pct
FROM zone_lookup
JOIN periods ON periods.year >= 2020
LEFT JOIN counts AS now ON now.id = LocationID AND now.year = periods.year AND now.month = periods.month
LEFT JOIN counts AS base ON base.id = LocationID AND base.year = 2019 AND base.month = periods.month
