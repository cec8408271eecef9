WITH findings AS (
    SELECT
        year(file_month)::INT AS year,
        if(zone_lookup.Zone IN ('JFK Airport', 'LaGuardia Airport'), 0, airport_fee) AS airport_fee_elsewhere,
        if(tpep_pickup_datetime < '2025-01-05', cbd_congestion_fee, 0) AS cbd_fee_too_early,
        if(payment_type = 2, tip_amount, 0) AS cash_tip,
        total_amount - list_sum([
            0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, cbd_congestion_fee
        ]) AS total_mismatch
    FROM kept_rows LEFT JOIN zone_lookup ON LocationID = PULocationID
)
SELECT year, rule, count(*) FILTER (offence::DECIMAL(18, 2) <> 0) AS hits,
    coalesce(sum(offence::DECIMAL(18, 2)), 0)::DOUBLE AS amount
FROM findings
UNPIVOT INCLUDE NULLS (offence FOR rule IN (airport_fee_elsewhere, cbd_fee_too_early, cash_tip, total_mismatch))
GROUP BY year, rule
