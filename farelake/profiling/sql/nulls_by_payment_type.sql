SELECT
    payment_type, count(*) AS row_count,
    row_count - count(passenger_count) AS null_passengers,
    row_count - count(RatecodeID) AS null_ratecodes,
    row_count - count(store_and_fwd_flag) AS null_flags,
    row_count - count(congestion_surcharge) AS null_surcharges,
    row_count - count(airport_fee) AS null_airport_fees,
    row_count - count(
        coalesce(passenger_count, RatecodeID, length(store_and_fwd_flag), congestion_surcharge, airport_fee)
    ) AS all_five_null
FROM raw_rows GROUP BY payment_type ORDER BY payment_type NULLS LAST
