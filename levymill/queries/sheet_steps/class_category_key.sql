SELECT entry_id, product_class, category,
       nullif(upper(concat_ws('/', nullif(trim(product_class, $WS), ''),
                                   nullif(trim(category, $WS), ''))), '') AS class_category
FROM product_catalog
