SELECT filing_period, jurisdiction_code, class_category, taxability_decision_path, rule_code,
       count(*) AS row_count,
       coalesce(sum(true_sales) FILTER (assumed_taxability_final = 'Exempt'), 0)::DECIMAL(28, 2)
           AS exempt_sales,
       coalesce(sum(true_sales) FILTER (assumed_taxability_final = 'Local Only'), 0)::DECIMAL(28, 2)
           AS local_only_sales,
       sum(true_sales)::DECIMAL(28, 2) AS state_deduction,
       sum(sales_tax_computed)::DECIMAL(28, 2) AS local_tax
FROM taxed_exports
WHERE assumed_taxability_final <> 'Taxable'
GROUP BY ALL
