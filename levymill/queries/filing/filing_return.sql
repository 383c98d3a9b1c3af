SELECT filing_period, jurisdiction_code, component, count(*) AS line_count,
       sum(net_sales)::DECIMAL(28, 2) AS gross_sales,
       coalesce(sum(net_sales) FILTER (taxability = 'Exempt'
           OR taxability = 'Local Only' AND component = 'state'), 0)::DECIMAL(28, 2) AS exempt_sales,
       (gross_sales - exempt_sales)::DECIMAL(28, 2) AS taxable_sales,
       sum(component_tax)::DECIMAL(28, 2) AS tax_due
FROM component_split JOIN sales_tax_fact USING (line_id)
GROUP BY filing_period, jurisdiction_code, component
