SELECT device_id, device_name, jurisdiction_code, jurisdiction_name, sold_at,
       sale_date AS order_date, gtin, description, class_category, assumed_taxability_final,
       rule_code, taxability_override_source, taxability_decision_path, eff_state_rate,
       eff_local_rate, eff_total_rate, extended_price, qty, discount, taxable_gross, nontax_gross,
       true_sales, sales_tax_computed, source_file, source_sheet
FROM taxed_exports LEFT JOIN jurisdictions USING (jurisdiction_code)
