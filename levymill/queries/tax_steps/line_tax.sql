SELECT line_id, net_sales, applied_rate,
       (net_sales::DECIMAL(20, 2) * applied_rate)::DECIMAL(28, 8) AS unrounded_tax, line_tax
FROM sales_tax_fact
