WITH judged AS (
    SELECT *, product_class IS NOT NULL AND jurisdiction_code IS NOT NULL AND has_rate AS covered
    FROM sales_tax_fact
)
SELECT ['period', 'jurisdiction', 'all'][grouping(filing_period, jurisdiction_code)] AS scope_kind,
       coalesce(filing_period, jurisdiction_code) AS scope_key,
       count(*) AS line_count, count(product_class) AS class_lines,
       count(jurisdiction_code) AS jurisdiction_lines, count(*) FILTER (has_rate) AS rate_lines,
       count(*) FILTER (covered) AS covered_lines,
       covered_lines / nullif(line_count, 0) AS line_coverage,
       coalesce(sum(abs(net_sales)) FILTER (covered), 0)::DOUBLE
           / nullif(sum(abs(net_sales)), 0)::DOUBLE AS sales_coverage,
       line_count > 0 AND covered_lines * 100 >= line_count * 99 AS passed
FROM judged
GROUP BY GROUPING SETS ((filing_period), (jurisdiction_code), ())
