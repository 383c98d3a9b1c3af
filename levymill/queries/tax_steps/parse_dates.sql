SELECT line_id, raw_txn_date, txn_date FROM parsed_orders
