WITH policies AS (
    SELECT line_id, class_category, filing_period, net_sales::DECIMAL(20, 2) AS amount,
           state_rate, local_rate,
           arg_max(p.taxability, revision_no)
               FILTER (revision_no = 1 OR coalesce(last_updated <= txn_date, true)) AS earlier,
           arg_max(p.taxability, revision_no) AS latest
    FROM sales_tax_fact
    JOIN sku_gtin_class USING (line_id)
    JOIN policy_drift p USING (class_category)
    WHERE txn_date IS NOT NULL
    GROUP BY ALL
)
SELECT class_category, filing_period, count(*) AS line_count,
       count(*) FILTER (earlier <> latest) AS changed_lines,
       coalesce(sum(amount) FILTER (earlier <> latest), 0)::DECIMAL(28, 2) AS changed_sales,
       sum(round_even(amount * CASE earlier WHEN 'Exempt' THEN 0 WHEN 'Local Only' THEN local_rate
                               ELSE state_rate + local_rate END, 2))::DECIMAL(28, 2) AS tax_then,
       sum(round_even(amount * CASE latest WHEN 'Exempt' THEN 0 WHEN 'Local Only' THEN local_rate
                               ELSE state_rate + local_rate END, 2))::DECIMAL(28, 2) AS tax_now
FROM policies
GROUP BY ALL
