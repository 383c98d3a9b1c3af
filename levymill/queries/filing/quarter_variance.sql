WITH totals AS (
    SELECT jurisdiction_code AS code, filing_period, date_trunc('quarter', txn_date) AS first_day,
           sum(net_sales)::DECIMAL(28, 2) AS sales, sum(line_tax)::DECIMAL(28, 2) AS tax
    FROM sales_tax_fact
    WHERE filing_period IS NOT NULL AND jurisdiction_code IS NOT NULL
    GROUP BY ALL
)
SELECT t.code AS jurisdiction_code, t.filing_period, t.sales AS net_sales, t.tax AS tax_due,
       t.tax::DOUBLE / nullif(t.sales, 0)::DOUBLE AS effective_rate,
       q.tax AS prior_quarter_tax, y.tax AS prior_year_tax,
       (t.tax - q.tax)::DOUBLE / nullif(abs(q.tax), 0)::DOUBLE AS quarter_change,
       (t.tax - y.tax)::DOUBLE / nullif(abs(y.tax), 0)::DOUBLE AS year_change
FROM totals t
LEFT JOIN totals q ON q.code = t.code AND q.first_day = t.first_day - INTERVAL 3 MONTH
LEFT JOIN totals y ON y.code = t.code AND y.first_day = t.first_day - INTERVAL 1 YEAR
