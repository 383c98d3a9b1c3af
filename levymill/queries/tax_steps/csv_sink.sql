SELECT * FROM fact_flat
