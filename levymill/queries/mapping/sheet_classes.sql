-- The SKU sheet with one row per SKU.
WITH pairs AS (
    SELECT DISTINCT sku, product_class, assumed_taxability
    FROM sku_tax_class
    WHERE sku IS NOT NULL
), agreed AS (
    SELECT sku, count(*) = 1 AS agrees,
           CASE WHEN agrees THEN min(product_class) END AS class,
           CASE WHEN agrees THEN min(assumed_taxability) END AS text
    FROM pairs
    GROUP BY sku
)
SELECT sku, CASE WHEN agrees THEN 'matched' ELSE 'conflict' END AS match_status,
       nullif(trim(class, $WS), '') AS product_class,
       CASE WHEN lower(text) LIKE '%local%' AND lower(text) LIKE '%only%'
            THEN 'Local Only'
            WHEN lower(text) LIKE '%exempt%' THEN 'Exempt'
            ELSE 'Taxable' END AS taxability
FROM agreed
