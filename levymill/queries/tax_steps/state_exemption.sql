SELECT line_id, net_sales, rate, full_tax AS spared_tax
FROM line_rates
WHERE taxability = 'Local Only' AND name = 'state'
