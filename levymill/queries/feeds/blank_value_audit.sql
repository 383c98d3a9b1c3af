-- Each cell becomes [rows, nulls, blanks], and the columns are then turned into rows.
WITH counted AS (
    SELECT 'order_details' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)),
                count(CASE WHEN trim(COLUMNS(*)::VARCHAR, $WS) = '' THEN 1 END)]
        FROM order_details) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'device_exports' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)),
                count(CASE WHEN trim(COLUMNS(*)::VARCHAR, $WS) = '' THEN 1 END)]
        FROM device_exports) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'sku_tax_class' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)),
                count(CASE WHEN trim(COLUMNS(*)::VARCHAR, $WS) = '' THEN 1 END)]
        FROM sku_tax_class) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'machine_map' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)),
                count(CASE WHEN trim(COLUMNS(*)::VARCHAR, $WS) = '' THEN 1 END)]
        FROM machine_map) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'jurisdiction_rates' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)),
                count(CASE WHEN trim(COLUMNS(*)::VARCHAR, $WS) = '' THEN 1 END)]
        FROM jurisdiction_rates) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'column_map' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)),
                count(CASE WHEN trim(COLUMNS(*)::VARCHAR, $WS) = '' THEN 1 END)]
        FROM column_map) ON COLUMNS(*) INTO NAME column_name VALUE counts)
)
SELECT table_name, column_name, counts[1] AS row_count, counts[2] AS null_count,
       counts[3] AS blank_count,
       (row_count - null_count - blank_count) / nullif(row_count, 0) AS filled_share
FROM counted
