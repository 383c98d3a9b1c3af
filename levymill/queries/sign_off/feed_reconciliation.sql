WITH ordered AS (
    SELECT device_number, txn_date AS sale_date, count(*) AS records, sum(net_sales) AS amount
    FROM normalize_orders
    WHERE is_paid AND txn_date IS NOT NULL
        AND device_number IN (SELECT device_id FROM device_exports)
    GROUP BY ALL
), exported AS (
    SELECT device_id AS device_number, sale_date, count(*) AS records, sum(gross) AS amount
    FROM dated_exports
    WHERE device_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT device_number, sale_date, coalesce(o.records, 0) AS order_lines,
       coalesce(e.records, 0) AS export_rows,
       coalesce(o.amount, 0)::DECIMAL(28, 2) AS order_amount,
       coalesce(e.amount, 0)::DECIMAL(28, 2) AS export_amount,
       (order_amount - export_amount)::DECIMAL(28, 2) AS difference,
       CASE WHEN e.records IS NULL THEN 'orders_only'
            WHEN o.records IS NULL THEN 'export_only'
            WHEN o.records = e.records AND o.amount = e.amount THEN 'match'
            ELSE 'differs' END AS outcome
FROM ordered o FULL JOIN exported e USING (device_number, sale_date)
