WITH periods AS (
    SELECT DISTINCT filing_period,
           (date_trunc('quarter', txn_date) + INTERVAL 3 MONTH)::DATE - 1 AS last_day
    FROM sales_tax_fact
    WHERE txn_date IS NOT NULL
), audited AS (
    SELECT k.*, p.*, count(line_id) AS line_count,
           count(*) FILTER (applied_rate <> CASE taxability WHEN 'Taxable' THEN known_full
               WHEN 'Local Only' THEN known_local ELSE 0 END) AS off_rate_lines,
           coalesce(sum(net_sales), 0)::DECIMAL(28, 2) AS net_sales,
           coalesce(sum(line_tax), 0)::DECIMAL(28, 2) AS tax_due
    FROM periods p
    JOIN known_rates k ON true
    LEFT JOIN sales_tax_fact f ON f.jurisdiction_code = k.jurisdiction_code
        AND f.filing_period = p.filing_period
    GROUP BY ALL
)
SELECT a.jurisdiction_code, filing_period, total_rate AS full_rate, local_rate AS local_only_rate,
       line_count, off_rate_lines, net_sales, tax_due,
       coalesce(total_rate = known_full AND local_rate = known_local AND off_rate_lines = 0, false)
           AS passed
FROM audited a
LEFT JOIN rate_timeline t ON t.jurisdiction_code = a.jurisdiction_code
    AND last_day BETWEEN valid_from AND valid_to
