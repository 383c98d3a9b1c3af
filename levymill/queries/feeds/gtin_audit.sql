WITH scanned AS (
    SELECT sku, gtin, count(*) AS row_count,
       CASE WHEN regexp_full_match(trim(gtin, $WS), '[0-9]{8,14}') AND regexp_matches(gtin, '[1-9]')
            THEN lpad(trim(gtin, $WS), 14, '0') END AS canonical_gtin
    FROM device_exports
    GROUP BY sku, gtin
)
SELECT sku, gtin, canonical_gtin,
       CASE WHEN coalesce(trim(gtin, $WS), '') = '' THEN 'MISSING'
            WHEN canonical_gtin IS NULL THEN 'MALFORMED'
            WHEN list_sum([canonical_gtin[i]::INT * (1 + 2 * (i % 2)) FOR i IN range(1, 15)]) % 10 > 0
            THEN 'BAD_CHECK_DIGIT'
            WHEN EXISTS (SELECT 1 FROM catalog_gtins c
                         WHERE c.sku = s.sku AND c.canonical_gtin = s.canonical_gtin) THEN 'MATCH'
            WHEN canonical_gtin IN (SELECT canonical_gtin FROM catalog_gtins) THEN 'OTHER_SKU'
            ELSE 'UNKNOWN' END AS finding,
       row_count
FROM scanned s
