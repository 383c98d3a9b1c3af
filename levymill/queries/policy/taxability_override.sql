WITH sources AS (
    SELECT c.*, override_taxability AS ruling, r.taxability AS by_rule, r.rule_code AS rules_code,
           p.taxability AS by_class, p.rule_code AS class_code,
           CASE WHEN trim(override_taxability, $WS) <> '' THEN 'OVERRIDE'
                WHEN r.rule_row IS NOT NULL THEN 'RULE'
                WHEN p.sheet_row IS NOT NULL THEN 'CLASS'
                ELSE 'DEFAULT' END AS path
    FROM keyed_catalog c
    JOIN product_rules r USING (sku)
    LEFT JOIN policy_drift p ON p.class_category = c.class_category AND p.is_current
)
SELECT sku, class_category,
       CASE WHEN path <> 'OVERRIDE' THEN coalesce(by_rule, by_class, 'Taxable')
            WHEN lower(ruling) LIKE '%local%' AND lower(ruling) LIKE '%only%'
            THEN 'Local Only'
            WHEN lower(ruling) LIKE '%exempt%' THEN 'Exempt'
            ELSE 'Taxable' END AS assumed_taxability_final,
       CASE path WHEN 'RULE' THEN rules_code WHEN 'CLASS' THEN class_code END AS rule_code,
       CASE path WHEN 'OVERRIDE' THEN override_by END AS taxability_override_source,
       path AS taxability_decision_path
FROM sources
