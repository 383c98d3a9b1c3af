SELECT line_id, o.device_number, txn_date, jurisdiction_code, resolved_by
FROM normalize_orders o
JOIN device_days d ON d.device_number IS NOT DISTINCT FROM o.device_number
    AND d.day IS NOT DISTINCT FROM o.txn_date
