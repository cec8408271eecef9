WITH used AS (
    SELECT field_name, code, count(*) AS row_count
    FROM (
        SELECT 'VendorID' AS field_name, VendorID AS code FROM raw_rows
        UNION ALL SELECT 'RatecodeID', round_even(RatecodeID, 0)::BIGINT FROM raw_rows
        UNION ALL SELECT 'payment_type', payment_type FROM raw_rows
    )
    GROUP BY ALL
),
listed AS (FROM code_labels WHERE field_name IN ('VendorID', 'RatecodeID', 'payment_type'))
SELECT field_name, code, code_label, coalesce(used.row_count, 0) AS row_count, CASE
    WHEN code IS NULL THEN 'missing'
    WHEN used.row_count IS NULL THEN 'unused'
    WHEN code_label IS NULL THEN 'unlisted'
    ELSE 'valid'
END AS status
FROM used FULL JOIN listed USING (field_name, code)
