SELECT
    year, ratecode_id, code_label AS rate_label, count(*) AS trips, count(passenger_count) AS counted_trips,
    avg(passenger_count) AS mean_passengers,
    (sum(fare) FILTER (fare > 0))::DOUBLE / (sum(miles) FILTER (fare > 0))::DOUBLE AS fare_per_mile
FROM valid_trips LEFT JOIN code_labels ON field_name = 'RatecodeID' AND code = ratecode_id
GROUP BY ALL
