SELECT CASE grouping(jurisdiction_code, device_number) WHEN 0 THEN 'device'
            WHEN 1 THEN 'jurisdiction' ELSE 'total' END AS rollup_level,
       jurisdiction_code, device_number, count(*) AS line_count,
       coalesce(sum(net_sales) FILTER (taxability = 'Taxable'), 0)::DECIMAL(28, 2)
           AS taxable_sales,
       coalesce(sum(net_sales) FILTER (taxability = 'Local Only'), 0)::DECIMAL(28, 2)
           AS local_only_sales,
       coalesce(sum(net_sales) FILTER (taxability = 'Exempt'), 0)::DECIMAL(28, 2)
           AS exempt_sales,
       coalesce(sum(line_tax), 0)::DECIMAL(28, 2) AS tax_due
FROM sales_tax_fact
GROUP BY ROLLUP (jurisdiction_code, device_number)
