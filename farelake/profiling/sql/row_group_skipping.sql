WITH groups AS (
    SELECT
        file_path, row_group_rows,
        [
            if(text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d', try_strptime(text, '%Y-%m-%d %H:%M:%S'), NULL)::DATE
            FOR text IN [stats_min, stats_max]
        ] AS bounds,
        unnest(range(
            make_date(year, month, 1), make_date(year, month, 1) + INTERVAL 1 MONTH, INTERVAL 1 DAY
        ))::DATE AS pickup_date
    FROM lake_chunks WHERE column_name = 'tpep_pickup_datetime'
),
judged AS (SELECT *, list_count(bounds) < 2 OR pickup_date BETWEEN bounds[1] AND bounds[2] AS needed FROM groups)
SELECT
    file_path, pickup_date, count(*) FILTER (needed) AS groups_read, count(*) FILTER (NOT needed) AS groups_skipped,
    coalesce(sum(row_group_rows) FILTER (needed), 0)::BIGINT AS rows_read
FROM judged GROUP BY ALL
