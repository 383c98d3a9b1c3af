WITH gaps AS (
    SELECT jurisdiction_code, lower(trim(component, $WS)) AS component, issue_from AS gap_from,
           issue_to AS gap_to, coalesce(rate, 0)::DECIMAL(9, 6) AS next_rate
    FROM rate_window_dq
    WHERE issue = 'GAP'
)
SELECT g.*, count(line_id) AS line_count,
       coalesce(sum(net_sales), 0)::DECIMAL(28, 2) AS exposed_sales,
       round_even(exposed_sales * next_rate, 2)::DECIMAL(28, 2) AS missed_tax
FROM gaps g
LEFT JOIN sales_tax_fact f ON f.jurisdiction_code = g.jurisdiction_code
    AND txn_date BETWEEN gap_from AND gap_to
    AND (taxability = 'Taxable' OR taxability = 'Local Only' AND component <> 'state')
GROUP BY g.jurisdiction_code, component, gap_from, gap_to, next_rate
