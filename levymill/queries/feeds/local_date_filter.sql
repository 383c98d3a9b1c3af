SELECT device_id, sku, sold_at, sold_local, sale_date,
       coalesce(order_date <> sale_date, false) AS date_differs, qty, extended_price, source_file
FROM dated_exports
WHERE sale_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
