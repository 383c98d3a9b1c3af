WITH repaired AS (
    SELECT f.*, f.product_class IS NULL AND coalesce(trim(c.product_class, $WS), '') <> ''
               AS is_repaired,
           CASE WHEN is_repaired THEN trim(c.product_class, $WS) ELSE f.product_class END AS class,
           CASE WHEN is_repaired THEN assumed_taxability_final ELSE taxability END AS treatment,
           (CASE treatment WHEN 'Exempt' THEN 0 WHEN 'Local Only' THEN local_rate
                           ELSE state_rate + local_rate END)::DECIMAL(9, 6) AS rate
    FROM sales_tax_fact f
    LEFT JOIN catalog_refresh_merge c USING (sku)
    LEFT JOIN taxability_override USING (sku)
)
SELECT line_id, class AS product_class, treatment AS taxability, rate AS applied_rate,
       round_even(net_sales::DECIMAL(20, 2) * rate, 2)::DECIMAL(18, 2) AS line_tax,
       repaired.line_tax AS previous_tax, is_repaired
FROM repaired
