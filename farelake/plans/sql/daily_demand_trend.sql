WITH days AS (
    SELECT day::DATE AS pickup_date, count(pickup) AS trips
    FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN valid_trips ON pickup::DATE = day::DATE
    GROUP BY ALL
)
SELECT
    pickup_date, trips,
    CASE WHEN row_number() OVER by_day >= 7 THEN avg(trips) OVER (by_day ROWS 6 PRECEDING) END AS mean_7d,
    lag(trips, 364) OVER by_day AS trips_year_ago,
    (lag(trips, 7) OVER by_day + lag(trips, 14) OVER by_day + lag(trips, 21) OVER by_day
        + lag(trips, 28) OVER by_day) / 4 AS usual_trips,
    coalesce(2 * trips < usual_trips, false) AS slump
FROM days
WINDOW by_day AS (ORDER BY pickup_date)
