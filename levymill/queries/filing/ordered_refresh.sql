SELECT 1 AS step_no, 'taxability_map' AS table_name, count(*) AS row_count,
       NULL::DECIMAL(28, 2) AS tax_control
FROM taxability_map
UNION ALL SELECT 2, 'rate_timeline', count(*), NULL
FROM rate_timeline
UNION ALL SELECT 3, 'placement_timeline', count(*), NULL
FROM placement_timeline
UNION ALL SELECT 4, 'audit_fact_rows', count(*), coalesce(sum(sales_tax_computed), 0)::DECIMAL(28, 2)
FROM audit_fact_rows
UNION ALL SELECT 5, 'fact_components', count(*), coalesce(sum(tax_total), 0)::DECIMAL(28, 2)
FROM fact_components
UNION ALL SELECT 6, 'unmatched_descriptions', count(*), NULL
FROM unmatched_descriptions
UNION ALL SELECT 7, 'coverage_summary', count(*), NULL
FROM coverage_summary
UNION ALL SELECT 8, 'summary_rollup', count(*),
    coalesce(sum(tax_due) FILTER (rollup_level = 'device'), 0)::DECIMAL(28, 2)
FROM summary_rollup
