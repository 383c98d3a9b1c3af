SELECT filing_period, f.jurisdiction_code,
       count(DISTINCT f.device_number) FILTER (resolved_by = 'zip') AS zip_devices,
       count(*) FILTER (resolved_by = 'zip') AS zip_lines,
       (sum(net_sales) FILTER (resolved_by = 'zip'))::DECIMAL(28, 2) AS zip_sales,
       (sum(line_tax) FILTER (resolved_by = 'zip'))::DECIMAL(28, 2) AS zip_tax,
       count(*) AS line_count, sum(line_tax)::DECIMAL(28, 2) AS tax_due,
       zip_lines / line_count AS zip_share
FROM sales_tax_fact f JOIN device_window_join USING (line_id)
GROUP BY filing_period, f.jurisdiction_code
HAVING zip_lines > 0
