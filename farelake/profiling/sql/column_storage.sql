SELECT
    column_name, total_bytes, ((total_bytes + 50000) // 100000) / 10 AS mb,
    100 * total_bytes / nullif(sum(total_bytes) OVER (), 0) AS share_pct
FROM (SELECT column_name, sum(compressed_bytes)::BIGINT AS total_bytes FROM lake_chunks GROUP BY ALL)
ORDER BY total_bytes DESC, column_name
