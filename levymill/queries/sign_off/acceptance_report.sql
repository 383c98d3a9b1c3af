WITH faults(check_name, found) AS (
    SELECT 'unmapped_class', count(*) FROM sales_tax_fact WHERE product_class IS NULL
    UNION ALL
    SELECT 'unmapped_jurisdiction', count(*) FROM sales_tax_fact WHERE jurisdiction_code IS NULL
    UNION ALL
    SELECT 'critical_descriptions', count(*) FROM unmatched_descriptions WHERE is_critical
    UNION ALL
    SELECT 'lookup_violations', (SELECT count(*) FROM taxability_map_dq)
        + (SELECT count(*) FROM rate_window_dq) + (SELECT count(*) FROM machine_map_dq)
    UNION ALL
    SELECT 'sentinel_failures', 2 - count(*) FROM sentinel_rates
    WHERE passed AND filing_period = '2025_Q4'
    UNION ALL
    SELECT 'parity_failures', count(*) FROM filing_parity WHERE outcome <> 'ok'
    UNION ALL
    SELECT 'split_mismatches', count(*) FROM sales_tax_fact f
    WHERE line_tax <> (SELECT sum(component_tax) FROM component_split s WHERE s.line_id = f.line_id)
)
SELECT check_name, found::DOUBLE AS measured, found = 0 AS passed FROM faults
UNION ALL
SELECT 'fact_rows', count(*), count(*) > 0 FROM sales_tax_fact
UNION ALL
SELECT 'line_coverage', line_coverage, passed FROM coverage_summary WHERE scope_kind = 'all'
