WITH bookings AS (
    SELECT *, (taxable_gross - tax_collected)::DOUBLE AS base
    FROM taxed_exports
    WHERE assumed_taxability_final = 'Taxable' AND eff_total_rate > 0
        AND tax_collected > 0 AND tax_collected < taxable_gross
)
SELECT device_id, jurisdiction_code, count(*) AS row_count,
       sum(base * tax_collected) / sum(base * base) AS fitted_rate,
       sum(base * base * eff_total_rate) / sum(base * base) AS expected_rate,
       abs(fitted_rate - expected_rate) > 0.005 AS is_suspect
FROM bookings
GROUP BY device_id, jurisdiction_code
HAVING row_count >= 10
