SELECT
    field_name, physical_type, count(DISTINCT file_path) AS files, count(DISTINCT feed) AS feeds,
    count(*) OVER (PARTITION BY lower(field_name)) > 1 AS drifting
FROM source_columns GROUP BY field_name, physical_type ORDER BY field_name, files DESC, physical_type NULLS FIRST
