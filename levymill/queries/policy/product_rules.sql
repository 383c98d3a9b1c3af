WITH conditions AS (
    SELECT rule_row, rule_priority, trim(rule_code, $WS) AS rule_code,
           coalesce(lower(trim(product_class, $WS)), '') AS class,
           coalesce(lower(trim(label_word, $WS)), '') AS word,
       CASE WHEN lower(taxability) LIKE '%local%' AND lower(taxability) LIKE '%only%'
            THEN 'Local Only'
            WHEN lower(taxability) LIKE '%exempt%' THEN 'Exempt'
            ELSE 'Taxable' END AS outcome
    FROM taxability_rules
    WHERE trim(taxability, $WS) <> ''
)
SELECT sku, rule_row, rule_code, outcome AS taxability,
       count(rule_row) OVER (PARTITION BY sku) AS matching_rules
FROM catalog_refresh_merge
LEFT JOIN conditions ON (class = '' OR class = lower(trim(product_class, $WS)))
    AND (word = '' OR list_bool_or([contains(lower(term), word) FOR term IN label_terms]))
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY rule_priority NULLS LAST, rule_row) = 1
