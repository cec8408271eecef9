WITH rebuilt AS (FROM resent_files WHERE loadable),
final AS (
    SELECT year, month, false AS refreshed, total FROM valid_trips ANTI JOIN rebuilt USING (year, month)
    UNION ALL
    SELECT year, month, true, total FROM resent_rows SEMI JOIN rebuilt USING (year, month) WHERE kept AND NOT is_suspect
)
SELECT year, month, count(*) AS trips, sum(total)::DOUBLE AS revenue, refreshed FROM final GROUP BY ALL
