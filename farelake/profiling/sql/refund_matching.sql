WITH amounts AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, total, count(*) AS n
    FROM exact_trips GROUP BY ALL
)
SELECT
    refund.* EXCLUDE (total, n), (-100 * refund.total)::BIGINT AS amount_cents, refund.n AS reversals,
    coalesce(charge.n, 0) AS charges, greatest(reversals - charges, 0) AS unmatched
FROM amounts AS refund
LEFT JOIN amounts AS charge
    ON charge.total = -refund.total AND charge.tpep_pickup_datetime = refund.tpep_pickup_datetime
    AND charge.tpep_dropoff_datetime IS NOT DISTINCT FROM refund.tpep_dropoff_datetime
    AND charge.pu_location_id IS NOT DISTINCT FROM refund.pu_location_id
    AND charge.do_location_id IS NOT DISTINCT FROM refund.do_location_id
WHERE refund.total < 0
