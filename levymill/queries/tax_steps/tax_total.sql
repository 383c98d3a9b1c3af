SELECT line_id, tax_total,
       (tax_state + tax_county + tax_city + tax_rtd + tax_special + tax_other)::DECIMAL(18, 2)
           AS sum_of_parts
FROM fact_components
