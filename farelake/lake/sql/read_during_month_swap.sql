-- The writer dies after its commit, so readers already see every new month.
WITH rebuilt AS (FROM resent_files WHERE loadable),
seen AS (
    SELECT year, month, total, true AS before, loadable IS NULL AS after
    FROM exact_trips LEFT JOIN rebuilt USING (year, month)
    UNION ALL
    SELECT year, month, total, false, true FROM resent_rows SEMI JOIN rebuilt USING (year, month) WHERE kept
)
SELECT
    year, month,
    count(*) FILTER (before) AS trips_staged, coalesce(sum(total) FILTER (before), 0)::DOUBLE AS revenue_staged,
    count(*) FILTER (after) AS trips_stopped, coalesce(sum(total) FILTER (after), 0)::DOUBLE AS revenue_stopped,
    trips_stopped AS trips_finished, revenue_stopped AS revenue_finished
FROM periods LEFT JOIN seen USING (year, month)
GROUP BY year, month
