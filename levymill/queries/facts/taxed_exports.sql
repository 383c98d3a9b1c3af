-- The audit fact with all the columns of the vendor's rows.
SELECT r.*, year(sale_date) || '_Q' || quarter(sale_date) AS filing_period,
       (CASE WHEN rate > 0 THEN gross ELSE 0 END)::DECIMAL(18, 2) AS taxable_gross,
       (gross - taxable_gross)::DECIMAL(18, 2) AS nontax_gross,
       (gross - tax)::DECIMAL(18, 2) AS true_sales, tax AS sales_tax_computed
FROM rated_exports r JOIN backed_out_prices ON price = gross AND rate = eff_total_rate
