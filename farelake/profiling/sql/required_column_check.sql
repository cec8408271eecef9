WITH files AS (
    SELECT
        file_path, coalesce(list(lower(field_name)) FILTER (num_children IS NULL), []) AS names,
        ['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid', 'dolocationid', 'passenger_count',
         'trip_distance', 'ratecodeid', 'payment_type', 'fare_amount', 'tip_amount', 'tolls_amount',
         'total_amount', 'congestion_surcharge', 'airport_fee'] AS required,
        ['cbd_congestion_fee', 'vendorid', 'store_and_fwd_flag', 'extra', 'mta_tax',
         'improvement_surcharge'] AS optional
    FROM footer_fields GROUP BY file_path
),
findings AS (
    SELECT
        file_path, names,
        [name FOR name IN required IF name NOT IN names] AS missing,
        [name FOR name IN list_distinct(names) IF name NOT IN list_concat(required, optional)] AS unlisted,
        [name FOR name IN list_distinct(names) IF len([1 FOR other IN names IF other = name]) > 1] AS repeated
    FROM files
)
SELECT
    file_path,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(unlisted), ','), '') AS unknown_columns,
    coalesce(array_to_string(list_sort(repeated), ','), '') AS ambiguous_columns,
    'cbd_congestion_fee' IN names AS has_cbd_fee, len(missing) = 0 AS complete
FROM findings
