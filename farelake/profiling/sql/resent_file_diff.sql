WITH common AS (FROM raw_trips_v1 INTERSECT ALL FROM raw_trips_resent)
SELECT
    source_file, coalesce(earlier.n, 0) AS rows_before, resent.n AS rows_after, coalesce(kept.n, 0) AS rows_kept,
    rows_after - rows_kept AS rows_added, rows_before - rows_kept AS rows_removed,
    rows_added + rows_removed > 0 AS changed
FROM (SELECT source_file, count(*) AS n FROM raw_trips_resent GROUP BY ALL) AS resent
LEFT JOIN (SELECT source_file, count(*) AS n FROM raw_trips_v1 GROUP BY ALL) AS earlier USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM common GROUP BY ALL) AS kept USING (source_file)
