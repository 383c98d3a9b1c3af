WITH sold AS (
    SELECT sku, count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS units,
           sum(net_sales)::DECIMAL(28, 2) AS net_sales
    FROM normalize_orders
    WHERE is_paid
    GROUP BY sku
)
SELECT sold.*, unit_cost,
       round_even(units * unit_cost, 2)::DECIMAL(28, 2) AS total_cost,
       (net_sales - total_cost)::DECIMAL(28, 2) AS margin,
       margin::DOUBLE / nullif(net_sales, 0)::DOUBLE AS margin_share,
       margin < 0 AS below_cost
FROM sold LEFT JOIN catalog_refresh_merge USING (sku)
