SELECT
    feed, count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    ((total_bytes + 5000000) // 10000000) / 100 AS size_gb, coalesce(sum(num_rows), 0)::BIGINT AS total_rows,
    count(*) - count(num_rows) AS unreadable_files
FROM footer_files WHERE file_name LIKE '%.parquet' GROUP BY feed
