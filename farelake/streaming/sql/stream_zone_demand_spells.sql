WITH marked AS (
    SELECT pu_location_id, pickup, total,
        pickup > lag(pickup) OVER (PARTITION BY pu_location_id ORDER BY pickup) + INTERVAL 30 MINUTE AS after_gap
    FROM valid_trips WHERE pu_location_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY pu_location_id ORDER BY pickup) AS spell FROM marked
)
SELECT pu_location_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
    count(*) AS trips, sum(total)::DOUBLE AS revenue
FROM numbered GROUP BY pu_location_id, spell
