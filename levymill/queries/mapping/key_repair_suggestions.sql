WITH known AS (
    SELECT 'sku' AS key_kind, sku AS known_key FROM sku_tax_class
    UNION SELECT 'device', device_number FROM machine_map
), sold AS (
    SELECT key_kind, as_written, count(*) AS line_count, sum(net_sales)::DECIMAL(28, 2) AS net_sales
    FROM (SELECT unnest(['sku', 'device']) AS key_kind, unnest([sku, device_number]) AS as_written,
                 net_sales
          FROM normalize_orders WHERE is_paid)
    GROUP BY ALL
)
SELECT key_kind, as_written, min(known_key) AS suggested_key, line_count, net_sales
FROM sold JOIN known USING (key_kind)
WHERE ltrim(nullif(lower(trim(as_written, $WS)), ''), '0')
    = ltrim(nullif(lower(trim(known_key, $WS)), ''), '0')
GROUP BY ALL
HAVING count(*) = 1 AND suggested_key <> as_written
