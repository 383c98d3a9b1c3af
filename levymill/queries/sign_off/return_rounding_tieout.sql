WITH per_rate AS (
    SELECT filing_period, jurisdiction_code, count(*) AS lines, sum(line_tax) AS by_line,
           round_even(sum(net_sales)::DECIMAL(28, 2) * applied_rate, 2) AS on_total
    FROM sales_tax_fact
    WHERE has_rate
    GROUP BY filing_period, jurisdiction_code, applied_rate
)
SELECT filing_period, jurisdiction_code, sum(lines)::BIGINT AS line_count,
       sum(by_line)::DECIMAL(28, 2) AS tax_by_line, sum(on_total)::DECIMAL(28, 2) AS tax_on_totals,
       (tax_by_line - tax_on_totals)::DECIMAL(28, 2) AS drift, abs(drift) <= 0.02 AS within_tolerance
FROM per_rate
GROUP BY filing_period, jurisdiction_code
