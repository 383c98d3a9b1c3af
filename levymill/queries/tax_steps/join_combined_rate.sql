SELECT line_id, jurisdiction_code, combined_rate FROM fact_flat
