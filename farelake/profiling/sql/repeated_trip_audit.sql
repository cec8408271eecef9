SELECT
    source_file, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    row_count - distinct_rows AS surplus_rows, max(copies) AS most_copies,
    coalesce(sum((copies - 1) * total_amount::DECIMAL(18, 2)), 0)::DOUBLE AS surplus_revenue
FROM (SELECT *, count(*) AS copies FROM raw_rows GROUP BY ALL)
GROUP BY source_file
