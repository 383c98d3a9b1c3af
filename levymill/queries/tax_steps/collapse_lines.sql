SELECT line_id, txn_date, jurisdiction_code, net_sales, count(*) AS rate_rows,
       sum(component_tax)::DECIMAL(30, 4) AS unrounded_tax
FROM line_rates
GROUP BY ALL
