-- The current catalog with each SKU's policy key and canonical GTIN.
SELECT *,
       nullif(upper(concat_ws('/', nullif(trim(product_class, $WS), ''),
                                   nullif(trim(category, $WS), ''))), '') AS class_category,
       CASE WHEN regexp_full_match(trim(gtin, $WS), '[0-9]{8,14}') AND regexp_matches(gtin, '[1-9]')
            THEN lpad(trim(gtin, $WS), 14, '0') END AS canonical_gtin
FROM catalog_refresh_merge
