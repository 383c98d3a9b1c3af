WITH flagged AS (
    SELECT source_file,
           sold_at IS NULL AND order_date IS NULL AS undated,
           order_date <> sold_local::DATE AS wrong_day,
           extended_price IS NULL AS unpriced,
           extended_price <> qty * unit_price::DECIMAL(28, 2) AS wrong_price,
           abs(discount) > abs(extended_price) AS wrong_discount,
           nullif(lower(trim(class_label_raw, $WS)), '')
               <> nullif(lower(trim(c.product_class, $WS)), '') AS wrong_class
    FROM dated_exports LEFT JOIN catalog_refresh_merge c USING (sku)
)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (undated) AS no_date,
       count(*) FILTER (wrong_day) AS date_mismatch,
       count(*) FILTER (unpriced) AS no_amount,
       count(*) FILTER (wrong_price) AS price_mismatch,
       count(*) FILTER (wrong_discount) AS excess_discount,
       count(*) FILTER (wrong_class) AS class_mismatch,
       count(*) FILTER (undated OR wrong_day OR unpriced OR wrong_price OR wrong_discount
                        OR wrong_class) AS faulty_rows
FROM flagged
GROUP BY source_file
