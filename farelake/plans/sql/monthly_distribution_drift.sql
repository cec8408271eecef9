WITH sides AS (
    SELECT make_date(year, month, 1) AS compared, total, 1 AS is_current FROM valid_trips
    UNION ALL SELECT (make_date(year, month, 1) + INTERVAL 1 MONTH)::DATE, total, 0 FROM valid_trips
),
sizes AS (
    SELECT compared, sum(is_current)::BIGINT AS trips, sum(1 - is_current)::BIGINT AS previous_trips
    FROM sides GROUP BY compared HAVING trips > 0 AND previous_trips > 0
),
gaps AS (
    SELECT sizes.*,
        sum(is_current) OVER up_to / trips - sum(1 - is_current) OVER up_to / previous_trips AS gap
    FROM sides JOIN sizes USING (compared)
    WINDOW up_to AS (PARTITION BY compared ORDER BY total)
)
SELECT year(compared)::INT AS year, month(compared)::INT AS month, trips, previous_trips,
    max(abs(gap)) AS largest_gap
FROM gaps GROUP BY ALL
