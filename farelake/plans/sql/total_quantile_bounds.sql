-- The exact quantiles of the total half a percent below and above each estimated level.
WITH groups AS (
    SELECT year, zone_lookup.Borough AS borough, count(*) AS trips, list(total_amount ORDER BY total) AS totals
    FROM valid_trips JOIN zone_lookup ON LocationID = pu_location_id GROUP BY ALL
)
SELECT year, borough, trips,
    [totals[(trips * (level - 5) + 999) // 1000] FOR level IN [500, 900, 990]] AS lowest,
    [totals[(trips * (level + 5) + 999) // 1000] FOR level IN [500, 900, 990]] AS highest
FROM groups
