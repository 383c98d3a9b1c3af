SELECT line_id, jurisdiction_code, txn_date, net_sales, component, rate, rate_effective_from,
       rate_effective_to, component_tax
FROM line_rates
