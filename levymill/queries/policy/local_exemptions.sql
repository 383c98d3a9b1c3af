SELECT jurisdiction_code, class_category, count(*) AS row_count,
       sum(gross)::DECIMAL(28, 2) AS gross_sales,
       sum(waived.tax)::DECIMAL(28, 2) AS tax_with,
       sum(unwaived.tax)::DECIMAL(28, 2) AS tax_without,
       sum(unwaived.tax - waived.tax)::DECIMAL(28, 2) AS tax_waived
FROM rated_exports
JOIN backed_out_prices waived ON waived.price = gross AND waived.rate = eff_total_rate
JOIN backed_out_prices unwaived ON unwaived.price = gross AND unwaived.rate = unwaived_rate
WHERE eff_total_rate <> unwaived_rate
GROUP BY ALL
