SELECT line_id, txn_date, device_number, sku, product_desc, qty, net_sales, product_class,
       coalesce(c.taxability, 'Taxable') AS taxability, p.jurisdiction_code, zip,
       coalesce(total_rate, 0)::DECIMAL(9, 6) AS combined_rate,
       (CASE c.taxability WHEN 'Exempt' THEN 0
                          WHEN 'Local Only' THEN greatest(combined_rate - 0.029, 0)
                          ELSE combined_rate END)::DECIMAL(9, 6) AS applied_rate,
       round_even(net_sales::DECIMAL(20, 2) * applied_rate, 2)::DECIMAL(18, 2) AS line_tax
FROM normalize_orders
LEFT JOIN class_key_alias c USING (sku)
LEFT JOIN snapshot_placements p USING (device_number)
LEFT JOIN rate_timeline t ON t.jurisdiction_code = p.jurisdiction_code
    AND DATE '2025-10-01' BETWEEN valid_from AND valid_to
WHERE is_paid
