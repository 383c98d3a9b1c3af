WITH already_listed AS (
    SELECT * FROM jurisdiction_rates
    WHERE jurisdiction_code = '80104' AND component = 'Special' AND rate = 0.0025
        AND rate_effective_from = DATE '2025-02-15' AND rate_effective_to = DATE '2025-08-31'
), restated AS (
    SELECT *,
           CASE WHEN jurisdiction_code = '80104' AND taxability <> 'Exempt'
                    AND txn_date BETWEEN DATE '2025-02-15' AND DATE '2025-08-31'
                    AND NOT EXISTS (SELECT 1 FROM already_listed)
                THEN round_even(net_sales::DECIMAL(20, 2) * (applied_rate + 0.0025), 2)
                ELSE line_tax END AS new_tax
    FROM sales_tax_fact
)
SELECT filing_period, jurisdiction_code, count(*) AS line_count,
       count(*) FILTER (new_tax <> line_tax) AS changed_lines,
       sum(line_tax)::DECIMAL(28, 2) AS tax_before, sum(new_tax)::DECIMAL(28, 2) AS tax_after,
       sum(new_tax - line_tax)::DECIMAL(28, 2) AS adjustment
FROM restated
GROUP BY ALL
