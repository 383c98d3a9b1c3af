WITH owners AS (
    SELECT lower(trim(listed, $WS)) AS component, min(column_no) AS column_no
    FROM (SELECT column_no, unnest(components) AS listed FROM portal_columns)
    GROUP BY ALL
), line_columns AS (
    SELECT line_id, coalesce(column_no, 0) AS column_no, sum(component_tax) AS tax,
           bool_and(component = 'state') AS only_state
    FROM component_split LEFT JOIN owners USING (component)
    GROUP BY ALL
), measures AS (
    SELECT filing_period, jurisdiction_code, column_no, sum(net_sales) AS gross, sum(tax) AS tax,
           sum(net_sales) FILTER (taxability = 'Exempt') AS exempt,
           sum(net_sales) FILTER (taxability = 'Local Only' AND only_state) AS state_exempt
    FROM sales_tax_fact JOIN line_columns USING (line_id)
    WHERE filing_period IS NOT NULL AND jurisdiction_code IS NOT NULL
    GROUP BY ALL
), headers AS (
    SELECT column_no,
           coalesce(nullif(trim(upload_header, $WS), ''), 'Column ' || column_no) AS upload_header
    FROM portal_columns
    UNION ALL SELECT 0, 'Unassigned'
), line_terms AS (
    SELECT line_no, unnest(terms, recursive := true) FROM return_form_layout
)
SELECT filing_period, jurisdiction_code, line_no, trim(line_label, $WS) AS line_label, column_no,
       upload_header,
       coalesce(round_even(sum(factor * CASE lower(trim(measure, $WS))
           WHEN 'gross' THEN gross WHEN 'exempt' THEN exempt
           WHEN 'state_exempt' THEN state_exempt WHEN 'tax' THEN tax END), 2), 0)
           ::DECIMAL(28, 2) AS amount
FROM (SELECT DISTINCT filing_period, jurisdiction_code FROM measures)
CROSS JOIN headers CROSS JOIN return_form_layout
LEFT JOIN line_terms USING (line_no)
LEFT JOIN measures USING (filing_period, jurisdiction_code, column_no)
GROUP BY ALL
