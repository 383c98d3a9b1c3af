SELECT o.device_number, resolved_by AS reason,
       count(*) AS line_count, sum(net_sales)::DECIMAL(28, 2) AS net_sales,
       min(o.txn_date) AS first_date, max(o.txn_date) AS last_date
FROM normalize_orders o JOIN device_window_join USING (line_id)
WHERE is_paid AND jurisdiction_code IS NULL
GROUP BY ALL
