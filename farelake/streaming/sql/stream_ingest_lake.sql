SELECT
    year, month, count(*) AS trips, count(*) FILTER (is_suspect) AS suspect_trips,
    count(*) FILTER (NOT is_suspect) AS valid_trips, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM exact_trips GROUP BY ALL
