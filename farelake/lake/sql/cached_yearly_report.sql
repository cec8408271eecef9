WITH added AS (
    FROM resent_rows JOIN resent_files USING (year, month)
    WHERE loadable AND kept AND source_file NOT IN (SELECT source_file FROM raw_rows)
),
counted AS (
    SELECT unnest([1, 2, 3, 4]) AS call_no, year, total FROM valid_trips
    UNION ALL SELECT unnest([3, 4]), year, total FROM added WHERE NOT is_suspect
)
SELECT
    call_no, year, count(*) AS trips, sum(total)::DOUBLE AS revenue,
    call_no IN (2, 4) OR (call_no = 3 AND NOT EXISTS (FROM added)) AS from_cache
FROM counted GROUP BY call_no, year
