WITH rebuilt AS (FROM resent_files WHERE loadable),
final AS (
    SELECT year, month, is_suspect, total, 1 AS present FROM exact_trips ANTI JOIN rebuilt USING (year, month)
    UNION ALL
    SELECT year, month, is_suspect, total, 1 FROM resent_rows SEMI JOIN rebuilt USING (year, month) WHERE kept
)
SELECT
    year, month,
    CASE loadable WHEN true THEN 'ok' WHEN false THEN 'transform_failed' ELSE 'untouched' END AS status,
    count(present) AS trips, count(*) FILTER (is_suspect) AS suspect_trips, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM periods LEFT JOIN resent_files USING (year, month) LEFT JOIN final USING (year, month)
GROUP BY ALL
