SELECT jurisdiction_code, count(*) AS line_count, sum(net_sales)::DECIMAL(28, 2) AS net_sales,
       sum(line_tax)::DECIMAL(28, 2) AS tax_collected
FROM fact_flat
WHERE jurisdiction_code IS NOT NULL
GROUP BY jurisdiction_code
