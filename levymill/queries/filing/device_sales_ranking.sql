WITH devices AS (
    SELECT filing_period, jurisdiction_code, device_number, count(*) AS line_count,
           sum(net_sales)::DECIMAL(28, 2) AS net_sales, sum(line_tax)::DECIMAL(28, 2) AS tax_due
    FROM sales_tax_fact
    WHERE filing_period IS NOT NULL AND jurisdiction_code IS NOT NULL
    GROUP BY ALL
)
SELECT filing_period, jurisdiction_code,
       (row_number() OVER (peers ORDER BY net_sales DESC, device_number))::INT AS sales_rank,
       device_number, line_count, net_sales, tax_due,
       net_sales::DOUBLE / nullif(sum(net_sales) OVER peers, 0)::DOUBLE AS sales_share
FROM devices
WINDOW peers AS (PARTITION BY filing_period, jurisdiction_code)
QUALIFY sales_rank <= 10
