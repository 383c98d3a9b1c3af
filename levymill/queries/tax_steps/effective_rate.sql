SELECT line_id, taxability, combined_rate, applied_rate FROM fact_flat
