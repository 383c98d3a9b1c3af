SELECT o.sku, CASE match_status WHEN 'matched' THEN 'blank_class' ELSE match_status END AS reason,
       count(*) AS line_count, sum(net_sales)::DECIMAL(28, 2) AS net_sales,
       min(o.txn_date) AS first_date, max(o.txn_date) AS last_date
FROM normalize_orders o JOIN join_tax_class USING (line_id)
WHERE is_paid AND product_class IS NULL
GROUP BY ALL
