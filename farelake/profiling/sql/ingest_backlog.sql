WITH expected AS (
    SELECT
        feed, year, month,
        printf('archive/%s/raw/yellow_tripdata_%04d-%02d.parquet', feed, year, month) AS source_path,
        printf('archive/%s/lake/trips/year=%d/month=%d/trips.parquet', feed, year, month) AS lake_path
    FROM (SELECT feed FROM footer_files UNION SELECT feed FROM footer_chunks), periods
),
found AS (SELECT *, lake_path IN (SELECT file_path FROM footer_chunks) AS in_lake FROM expected)
SELECT found.*, CASE
    WHEN file_path IS NULL THEN 'source_missing'
    WHEN num_rows IS NULL THEN 'unreadable'
    WHEN in_lake THEN 'skipped'
    ELSE 'pending'
END AS status
FROM found LEFT JOIN footer_files ON file_path = source_path
