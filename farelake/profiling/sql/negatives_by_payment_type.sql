SELECT payment_type, count(*) AS negative_rows, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS negative_amount
FROM raw_rows WHERE total_amount < 0 GROUP BY payment_type ORDER BY payment_type NULLS LAST
