SELECT line_id, device_number, jurisdiction_code, zip FROM fact_flat
