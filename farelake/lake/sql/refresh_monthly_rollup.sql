WITH rebuilt AS (FROM resent_files WHERE loadable),
earlier AS (SELECT year, month, pu_location_id AS id, count(*) AS n, sum(total) AS amount FROM valid_trips GROUP BY ALL),
later AS (
    FROM earlier ANTI JOIN rebuilt USING (year, month)
    UNION ALL
    SELECT year, month, PULocationID, count(*), sum(total)
    FROM resent_rows SEMI JOIN rebuilt USING (year, month) WHERE kept AND NOT is_suspect GROUP BY ALL
)
SELECT
    coalesce(later.year, earlier.year) AS year, coalesce(later.month, earlier.month) AS month,
    coalesce(later.id, earlier.id)::INT AS pu_location_id,
    CASE
        WHEN earlier.n IS NULL THEN 'inserted'
        WHEN later.n IS NULL THEN 'deleted'
        WHEN earlier.n <> later.n OR earlier.amount <> later.amount THEN 'updated'
        ELSE 'unchanged'
    END AS change,
    later.n AS trips, later.amount::DOUBLE AS revenue
FROM earlier
FULL JOIN later ON earlier.year = later.year AND earlier.month = later.month AND earlier.id IS NOT DISTINCT FROM later.id
