WITH firsts AS (
    SELECT feed, file_name, lower(field_name) AS column_key, field_name, physical_type FROM source_columns
    QUALIFY row_number() OVER (PARTITION BY file_path, column_key ORDER BY field_position) = 1
),
earlier AS (FROM firsts WHERE file_name = 'yellow_tripdata_2019-01.parquet'),
later AS (FROM firsts WHERE file_name = 'yellow_tripdata_2025-01.parquet')
SELECT
    feed, column_key, earlier.field_name AS old_name, later.field_name AS new_name,
    earlier.physical_type AS old_type, later.physical_type AS new_type,
    CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' ELSE coalesce(nullif(concat_ws(
        '_', if(old_name <> new_name, 'renamed', NULL), if(old_type IS DISTINCT FROM new_type, 'retyped', NULL)
    ), ''), 'same') END AS change
FROM earlier FULL JOIN later USING (feed, column_key)
WHERE feed IN (SELECT feed FROM earlier INTERSECT SELECT feed FROM later)
