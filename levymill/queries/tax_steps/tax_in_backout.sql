SELECT device_id, sold_at, sku, gross, eff_total_rate, true_sales, sales_tax_computed
FROM taxed_exports
