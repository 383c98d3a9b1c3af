-- Policy rows with their class key and their trimmed taxability text.
SELECT *, trim(assumed_taxability, $WS) AS text,
       nullif(upper(concat_ws('/', nullif(trim(product_class, $WS), ''),
                                   nullif(trim(category, $WS), ''))), '') AS class_category
FROM policy_sheet
