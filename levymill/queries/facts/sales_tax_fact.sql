SELECT line_id, o.txn_date, year(o.txn_date) || '_Q' || quarter(o.txn_date) AS filing_period,
       o.device_number, o.sku, product_class, taxability, d.jurisdiction_code, net_sales,
       valid_from IS NOT NULL AS has_rate,
       coalesce(t.state_rate, 0)::DECIMAL(9, 6) AS state_rate,
       coalesce(t.local_rate, 0)::DECIMAL(9, 6) AS local_rate,
       coalesce(CASE taxability WHEN 'Taxable' THEN total_rate WHEN 'Local Only' THEN t.local_rate END,
                0)::DECIMAL(9, 6) AS applied_rate,
       round_even(net_sales::DECIMAL(20, 2) * applied_rate, 2)::DECIMAL(18, 2) AS line_tax
FROM normalize_orders o
JOIN join_tax_class USING (line_id)
JOIN device_window_join d USING (line_id)
LEFT JOIN rate_timeline t ON t.jurisdiction_code = d.jurisdiction_code
    AND o.txn_date BETWEEN valid_from AND valid_to
WHERE is_paid
