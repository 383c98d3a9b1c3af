WITH priced AS (
    SELECT line_id, sku, (net_sales * 100)::BIGINT AS cents, cents // qty AS whole,
           ((whole + (2 * (cents % qty) + whole % 2 > qty)::INT) * 0.01)::DECIMAL(18, 2) AS unit_price
    FROM normalize_orders
    WHERE is_paid AND trim(sku, $WS) <> '' AND qty > 0 AND net_sales > 0
), medians AS (
    SELECT sku, count(*) AS sku_lines,
           list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY sku
)
SELECT line_id, sku, unit_price, median_price, sku_lines,
       CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (sku)
WHERE sku_lines >= 10 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)
