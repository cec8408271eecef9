WITH spans AS (
    SELECT feed, field_name, physical_type, min(file_name) AS first_file, max(file_name) AS last_file,
        count(DISTINCT file_name) AS files
    FROM source_columns GROUP BY ALL
)
SELECT *, files = (
    SELECT count(DISTINCT file_name) FROM source_columns AS other
    WHERE other.feed = spans.feed AND file_name BETWEEN first_file AND last_file
) AS clean
FROM spans
