SELECT
    year, month,
    CASE is_suspect WHEN true THEN 'suspect' WHEN false THEN 'valid' ELSE 'undecided' END AS old_state,
    CASE
        WHEN miles <= 0 OR miles > 30 OR total > 200 THEN 'suspect'
        WHEN miles IS NULL OR total IS NULL THEN 'undecided'
        ELSE 'valid'
    END AS new_state,
    count(*) AS trips, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM exact_trips GROUP BY ALL
