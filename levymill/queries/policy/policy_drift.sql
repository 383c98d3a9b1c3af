WITH readings AS (
    SELECT *,
       CASE WHEN lower(text) LIKE '%local%' AND lower(text) LIKE '%only%'
            THEN 'Local Only'
            WHEN lower(text) LIKE '%exempt%' THEN 'Exempt'
            ELSE 'Taxable' END AS taxability
    FROM keyed_policy
    WHERE class_category IS NOT NULL
)
SELECT sheet_row, class_category, (row_number() OVER history)::INT AS revision_no, last_updated,
       taxability, lag(taxability) OVER history AS previous_taxability,
       coalesce(previous_taxability <> taxability, false) AS is_change,
       revision_no = count(*) OVER (PARTITION BY class_category) AS is_current,
       trim(rule_code, $WS) AS rule_code, policy_source
FROM readings
WINDOW history AS (PARTITION BY class_category ORDER BY last_updated NULLS FIRST, sheet_row)
