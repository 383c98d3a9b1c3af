-- Every well-formed GTIN that any entry gives a SKU.
SELECT DISTINCT sku,
       CASE WHEN regexp_full_match(trim(gtin, $WS), '[0-9]{8,14}') AND regexp_matches(gtin, '[1-9]')
            THEN lpad(trim(gtin, $WS), 14, '0') END AS canonical_gtin
FROM product_catalog
WHERE sku IS NOT NULL AND canonical_gtin IS NOT NULL
