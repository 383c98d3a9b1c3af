SELECT jurisdiction_code, count(*) AS line_count, sum(net_sales)::DECIMAL(28, 2) AS net_sales,
       sum(tax_total)::DECIMAL(28, 2) AS tax_collected
FROM fact_components
GROUP BY jurisdiction_code
