SELECT
    pickup::DATE AS pickup_date, pu_location_id, payment_type, count(*) AS trips, sum(total)::DOUBLE AS revenue,
    coalesce(sum(fare), 0)::DOUBLE AS fares, coalesce(sum(tip_amount::DECIMAL(18, 2)), 0)::DOUBLE AS tips,
    sum(valid_trips.miles)::DOUBLE AS miles
FROM valid_trips GROUP BY ALL
