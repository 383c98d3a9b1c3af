SELECT coalesce(year(txn_date) || '_Q' || quarter(txn_date), 'undated') AS archive_folder,
       count(*) AS line_count, min(txn_date) AS first_date, max(txn_date) AS last_date,
       sum(net_sales)::DECIMAL(28, 2) AS net_sales, sum(tax_total)::DECIMAL(28, 2) AS tax_total
FROM fact_components
GROUP BY archive_folder
