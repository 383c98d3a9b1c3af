SELECT line_id, taxability, component, net_sales, rate, full_tax FROM line_rates
