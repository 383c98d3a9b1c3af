WITH RECURSIVE replacements AS (
    SELECT sku, replaced_by FROM catalog_refresh_merge WHERE trim(replaced_by, $WS) <> ''
), walks(sku, reached, visited) AS (
    SELECT sku, sku, [sku] FROM catalog_refresh_merge
    UNION ALL
    SELECT w.sku, replaced_by, list_append(visited, replaced_by)
    FROM walks w JOIN replacements r ON r.sku = w.reached
    WHERE NOT list_contains(visited, replaced_by)
), ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT sku FROM replacements)
)
SELECT sku, reached AS final_sku, (len(visited) - 1)::INT AS hops,
       CASE WHEN reached IS NULL THEN 'loop'
            WHEN reached = sku THEN 'current'
            WHEN reached IN (SELECT sku FROM catalog_refresh_merge) THEN 'replaced'
            ELSE 'dangling' END AS outcome
FROM catalog_refresh_merge LEFT JOIN ends USING (sku)
