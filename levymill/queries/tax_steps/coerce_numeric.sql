SELECT line_id, raw_net_sales, net_sales, amount_ok FROM parsed_orders
