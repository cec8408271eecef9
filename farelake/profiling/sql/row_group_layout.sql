SELECT
    file_path, count(*) AS row_groups, max(group_rows) AS largest_group_rows, sum(group_rows)::BIGINT AS num_rows,
    greatest(ceil(num_rows / 2000000), 1)::BIGINT AS target_groups,
    row_groups > target_groups OR bool_or(other_codec) AS needs_rewrite
FROM (
    SELECT file_path, row_group_id, row_group_rows AS group_rows, bool_or(codec <> 'ZSTD') AS other_codec
    FROM lake_chunks GROUP BY ALL
)
GROUP BY file_path
