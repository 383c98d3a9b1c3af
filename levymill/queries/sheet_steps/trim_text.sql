SELECT entry_id, trim(description, $WS) AS description, trim(product_class, $WS) AS product_class,
       trim(category, $WS) AS category
FROM product_catalog
