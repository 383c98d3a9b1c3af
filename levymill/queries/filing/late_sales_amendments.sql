WITH judged AS (
    SELECT f.*, received_at,
           (date_trunc('quarter', f.txn_date) + INTERVAL 3 MONTH)::DATE - 1 + 20 AS due_date,
           received_at::DATE > due_date AS late
    FROM sales_tax_fact f JOIN order_details USING (line_id)
)
SELECT filing_period, jurisdiction_code, due_date, count(*) FILTER (late) AS late_lines,
       (sum(net_sales) FILTER (late))::DECIMAL(28, 2) AS late_sales,
       (sum(line_tax) FILTER (late))::DECIMAL(28, 2) AS late_tax,
       coalesce(sum(line_tax) FILTER (NOT late), 0)::DECIMAL(28, 2) AS on_time_tax,
       sum(line_tax)::DECIMAL(28, 2) AS amended_tax,
       max(received_at) FILTER (late) AS last_received_at
FROM judged
GROUP BY ALL
HAVING late_lines > 0
