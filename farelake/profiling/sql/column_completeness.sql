WITH counts AS (
    SELECT file_month, count(*) AS row_count, count(COLUMNS(* EXCLUDE (source_file, file_month)))
    FROM raw_rows GROUP BY file_month
),
shares AS (
    SELECT file_month, column_name, row_count, row_count - filled AS null_rows, 100 * null_rows / row_count AS null_pct
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (file_month, row_count)) INTO NAME column_name VALUE filled)
)
SELECT
    year(now.file_month)::INT AS year, month(now.file_month)::INT AS month, now.* EXCLUDE (file_month),
    earlier.null_pct AS previous_null_pct, coalesce(abs(now.null_pct - earlier.null_pct) > 20, false) AS shifted
FROM shares AS now
ASOF LEFT JOIN shares AS earlier ON now.column_name = earlier.column_name AND now.file_month > earlier.file_month
