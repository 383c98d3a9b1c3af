-- Each paid line with every rate row in force, and its yield before and after exemptions.
SELECT f.*, r.* EXCLUDE (jurisdiction_code),
       taxability = 'Taxable' OR taxability = 'Local Only' AND name <> 'state' AS is_due,
       round_even(net_sales::DECIMAL(20, 2) * coalesce(rate, 0), 4)::DECIMAL(20, 4) AS full_tax,
       (CASE WHEN is_due THEN full_tax ELSE 0 END)::DECIMAL(20, 4) AS component_tax
FROM sales_tax_fact f JOIN distinct_rates r USING (jurisdiction_code)
WHERE txn_date BETWEEN rate_effective_from AND rate_effective_to
