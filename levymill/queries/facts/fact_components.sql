WITH yields AS (
    SELECT line_id,
           sum(component_tax) FILTER (name = 'state') AS tax_state,
           sum(component_tax) FILTER (name = 'county') AS tax_county,
           sum(component_tax) FILTER (name = 'city') AS tax_city,
           sum(component_tax) FILTER (name = 'rtd') AS tax_rtd,
           sum(component_tax) FILTER (name = 'special') AS tax_special,
           sum(component_tax) FILTER (name NOT IN ('state', 'county', 'city', 'rtd', 'special'))
               AS tax_other,
           sum(component_tax) AS tax_total
    FROM line_rates
    GROUP BY line_id
)
SELECT line_id, txn_date, device_number, sku, jurisdiction_code, taxability, net_sales,
       round_even(coalesce(COLUMNS('^tax_'), 0), 2)::DECIMAL(18, 2)
FROM sales_tax_fact LEFT JOIN yields USING (line_id)
