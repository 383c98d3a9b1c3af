SELECT line_id, txn_date, device_number, sku, product_desc, qty, net_sales, amount_ok, is_paid
FROM parsed_orders
