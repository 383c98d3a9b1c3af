WITH compared AS (
    SELECT f.*, coalesce(CASE taxability WHEN 'Taxable' THEN t.total_rate
                                         WHEN 'Local Only' THEN t.local_rate END, 0) AS frozen_rate
    FROM sales_tax_fact f
    LEFT JOIN rate_timeline t ON t.jurisdiction_code = f.jurisdiction_code
        AND DATE '2025-09-30' BETWEEN valid_from AND valid_to
    WHERE txn_date IS NOT NULL AND f.jurisdiction_code IS NOT NULL
)
SELECT filing_period, jurisdiction_code, count(*) AS line_count,
       count(*) FILTER (applied_rate <> frozen_rate) AS changed_lines,
       sum(line_tax)::DECIMAL(28, 2) AS tax_due,
       sum(round_even(net_sales::DECIMAL(20, 2) * frozen_rate, 2))::DECIMAL(28, 2) AS baseline_tax,
       (tax_due - baseline_tax)::DECIMAL(28, 2) AS rate_effect
FROM compared
GROUP BY filing_period, jurisdiction_code
