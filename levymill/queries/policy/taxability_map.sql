SELECT DISTINCT class_category,
       CASE WHEN text = '' THEN '' ELSE array_to_string(
           [CASE WHEN i > 1 AND regexp_matches(text[i - 1], '\pL') THEN lower(text[i])
                 ELSE upper(text[i]) END FOR i IN range(1, length(text) + 1)], '') END
           AS assumed_taxability,
       trim(rule_code, $WS) AS rule_code, trim(class_notes, $WS) AS class_notes,
       trim(tax_class_version, $WS) AS tax_class_version,
       'Tax_Class.xlsx' AS source_file, 'Tax_Class' AS source_sheet
FROM keyed_policy
