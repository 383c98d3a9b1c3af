SELECT line_id, sku, canonical_gtin AS gtin, c.class_category, taxability, rule_code,
       CASE WHEN c.class_category IS NULL THEN 'NO_CLASS'
            WHEN sheet_row IS NULL THEN 'NO_POLICY'
            WHEN canonical_gtin IS NULL THEN 'EXCEPTION_PENDING'
            ELSE 'OK' END AS mapping_status
FROM normalize_orders
LEFT JOIN keyed_catalog c USING (sku)
LEFT JOIN policy_drift p ON p.class_category = c.class_category AND is_current
WHERE is_paid
