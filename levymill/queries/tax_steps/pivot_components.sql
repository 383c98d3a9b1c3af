SELECT line_id, COLUMNS('^tax_') FROM fact_components
