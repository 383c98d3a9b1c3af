WITH checked AS (
    SELECT line_id, f.net_sales, source_file, unnest([
        {reason: 'NO_CLASS', holds: product_class IS NULL, cause: f.sku},
        {reason: 'EXCEPTION_PENDING', holds: gtin IS NULL, cause: f.sku},
        {reason: 'NO_JURISDICTION', holds: jurisdiction_code IS NULL, cause: f.device_number},
        {reason: 'NO_RATE',
         holds: jurisdiction_code IS NOT NULL AND f.txn_date IS NOT NULL AND NOT has_rate,
         cause: jurisdiction_code},
        {reason: 'BAD_DATE', holds: f.txn_date IS NULL, cause: raw_txn_date},
        {reason: 'BAD_AMOUNT', holds: NOT amount_ok, cause: raw_net_sales}]) AS fault
    FROM sales_tax_fact f JOIN parsed_orders USING (line_id) JOIN sku_gtin_class USING (line_id)
)
SELECT line_id, fault.reason AS reason, fault.cause AS offending_value, net_sales, source_file
FROM checked
WHERE fault.holds
