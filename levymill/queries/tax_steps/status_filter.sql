SELECT line_id, txn_status, net_sales FROM parsed_orders WHERE is_paid
