SELECT jurisdiction_code, jurisdiction_name, count(*) AS line_count,
       count(*) FILTER (NOT has_rate) AS unrated_lines,
       sum(net_sales)::DECIMAL(28, 2) AS net_sales, sum(line_tax)::DECIMAL(28, 2) AS tax_due
FROM sales_tax_fact LEFT JOIN jurisdictions USING (jurisdiction_code)
GROUP BY ALL
