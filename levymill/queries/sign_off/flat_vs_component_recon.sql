SELECT line_id, flat.line_tax AS flat_tax, tax_total AS component_tax,
       (tax_total - flat.line_tax)::DECIMAL(18, 2) AS difference,
       CASE WHEN flat.jurisdiction_code IS DISTINCT FROM c.jurisdiction_code THEN 'jurisdiction'
            WHEN flat.taxability <> c.taxability THEN 'taxability'
            WHEN flat.applied_rate <> dated.applied_rate THEN 'rate'
            ELSE 'rounding' END AS cause
FROM fact_flat flat
JOIN fact_components c USING (line_id)
JOIN sales_tax_fact dated USING (line_id)
WHERE flat.line_tax <> tax_total
