SELECT sku, assumed_taxability,
       CASE WHEN text = '' THEN '' ELSE array_to_string(
           [CASE WHEN i > 1 AND regexp_matches(text[i - 1], '\pL') THEN lower(text[i])
                 ELSE upper(text[i]) END FOR i IN range(1, length(text) + 1)], '') END
           AS proper_taxability
FROM (SELECT *, trim(assumed_taxability, $WS) AS text FROM sku_tax_class)
