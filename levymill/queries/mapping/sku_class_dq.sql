WITH flags AS (
    SELECT sku, count(*) > count(DISTINCT sku_tax_class) AS is_repeated,
           bool_or(coalesce(trim(product_class, $WS), '') = '') AS lacks_class,
           bool_or(coalesce(lower(trim(assumed_taxability, $WS)), '')
                   NOT IN ('taxable', 'exempt', 'local only')) AS is_misspelled
    FROM sku_tax_class
    GROUP BY sku
), compared AS (
    SELECT *, CASE WHEN match_status = 'matched' THEN taxability END AS sheet_taxability,
           assumed_taxability_final AS policy_taxability
    FROM flags JOIN sheet_classes USING (sku) FULL JOIN taxability_override USING (sku)
), findings AS (
    SELECT sku, unnest([
        CASE WHEN is_repeated THEN 'DUPLICATE' END,
        CASE WHEN match_status = 'conflict' THEN 'CONFLICT' END,
        CASE WHEN lacks_class THEN 'NO_CLASS' END,
        CASE WHEN is_misspelled THEN 'BAD_TAXABILITY' END,
        CASE WHEN match_status IS NULL THEN 'NOT_IN_SHEET' END,
        CASE WHEN policy_taxability IS NULL THEN 'NOT_IN_CATALOG' END,
        CASE WHEN sheet_taxability <> policy_taxability THEN 'POLICY_MISMATCH' END]) AS issue,
        sheet_taxability, policy_taxability
    FROM compared
)
SELECT * FROM findings WHERE issue IS NOT NULL
