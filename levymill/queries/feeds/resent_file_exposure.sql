WITH copies AS (
    SELECT copy_file AS source_file, bool_or(is_identical) AS is_identical
    FROM resent_file_detection
    GROUP BY copy_file
)
SELECT filing_period, jurisdiction_code, count(*) AS resent_lines,
       sum(f.net_sales)::DECIMAL(28, 2) AS resent_sales, sum(line_tax)::DECIMAL(28, 2) AS resent_tax,
       coalesce(sum(line_tax) FILTER (is_identical), 0)::DECIMAL(28, 2) AS certain_tax
FROM sales_tax_fact f JOIN order_details USING (line_id) JOIN copies USING (source_file)
GROUP BY ALL
