-- Vendor rows with their jurisdiction, taxability and rates, with and without local waivers.
WITH waivers AS (
    SELECT DISTINCT jurisdiction_code, upper(trim(entry.class_category, $WS)) AS waived_class,
           nullif(lower(trim(entry.component, $WS)), '') AS waived_name
    FROM (SELECT jurisdiction_code, unnest(exemptions) AS entry FROM jurisdictions)
), placed AS (
    SELECT e.*, jurisdiction_code, class_category, rule_code, taxability_override_source,
           coalesce(t.assumed_taxability_final, 'Taxable') AS assumed_taxability_final,
           coalesce(t.taxability_decision_path, 'DEFAULT') AS taxability_decision_path
    FROM dated_exports e
    LEFT JOIN device_days ON device_number = device_id AND day IS NOT DISTINCT FROM e.sale_date
    LEFT JOIN taxability_override t ON t.sku = e.sku
), owed AS (
    SELECT row_id, sum(rate) FILTER (name = 'state' AND waived_name IS NULL) AS to_state,
           sum(rate) FILTER (name <> 'state' AND waived_name IS NULL) AS to_others,
           sum(rate) AS unwaived
    FROM placed p
    JOIN distinct_rates r ON r.jurisdiction_code = p.jurisdiction_code
        AND sale_date BETWEEN rate_effective_from AND rate_effective_to
    LEFT JOIN waivers w ON w.jurisdiction_code = p.jurisdiction_code
        AND waived_class = class_category AND waived_name = name
    WHERE assumed_taxability_final = 'Taxable'
        OR assumed_taxability_final = 'Local Only' AND name <> 'state'
    GROUP BY row_id
)
SELECT placed.*, coalesce(to_state, 0)::DECIMAL(9, 6) AS eff_state_rate,
       coalesce(to_others, 0)::DECIMAL(9, 6) AS eff_local_rate,
       (eff_state_rate + eff_local_rate)::DECIMAL(9, 6) AS eff_total_rate,
       coalesce(unwaived, 0)::DECIMAL(9, 6) AS unwaived_rate
FROM placed LEFT JOIN owed USING (row_id)
