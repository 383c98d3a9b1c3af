WITH ordered AS (
    SELECT sku, row_number() OVER queue AS work_order, line_count, net_sales,
           (sum(line_count) OVER queue)::BIGINT AS cumulative_lines,
           (SELECT count(*) FROM sales_tax_fact) AS paid,
           (SELECT count(product_class) FROM sales_tax_fact) AS classed
    FROM unmapped_skus
    WHERE trim(sku, $WS) <> ''
    WINDOW queue AS (ORDER BY line_count DESC, net_sales DESC, sku)
)
SELECT * EXCLUDE (paid, classed), (classed + cumulative_lines) / paid AS coverage_after,
       (classed + cumulative_lines - line_count) * 100 < paid * 99 AS is_needed
FROM ordered
