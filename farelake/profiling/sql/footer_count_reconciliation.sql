WITH sources AS (
    SELECT feed, file_name[17:20]::INT AS year, file_name[22:23]::INT AS month, num_rows AS rows_read
    FROM footer_files WHERE file_path LIKE '%.parquet'
),
stored AS (
    SELECT feed, year, month, sum(row_group_rows)::BIGINT AS rows_written
    FROM (SELECT DISTINCT feed, year, month, row_group_id, row_group_rows FROM lake_chunks) GROUP BY ALL
)
SELECT feed, year, month, rows_read, rows_written, rows_read - rows_written AS rows_discarded, CASE
    WHEN rows_written IS NULL THEN 'not_loaded'
    WHEN rows_read IS NULL THEN 'unverifiable'
    WHEN rows_written > rows_read THEN 'surplus'
    ELSE 'ok'
END AS verdict
FROM sources FULL JOIN stored USING (feed, year, month)
