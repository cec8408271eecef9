WITH rides AS (FROM valid_trips WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOUR),
steps AS (
    SELECT pickup AS moment, 1 AS step FROM rides
    UNION ALL SELECT dropoff, -1 FROM rides
    UNION ALL SELECT dropoff::DATE::TIMESTAMP, 0 FROM rides
),
levels AS (SELECT DISTINCT moment, sum(step) OVER (ORDER BY moment)::BIGINT AS under_way FROM steps)
SELECT moment::DATE AS service_date, under_way AS peak_trips, moment AS peak_at
FROM levels WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY under_way DESC, moment) = 1
