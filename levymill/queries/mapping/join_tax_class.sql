SELECT line_id, sku, coalesce(match_status, 'unknown') AS match_status, product_class,
       coalesce(taxability, 'Taxable') AS taxability
FROM order_details LEFT JOIN sheet_classes USING (sku)
