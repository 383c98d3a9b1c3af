WITH products AS (
    SELECT sku, lower(trim(product_class, $WS)) AS class, lower(trim(category, $WS)) AS kind,
           [lower(trim(term, $WS)) FOR term IN label_terms] AS terms
    FROM catalog_refresh_merge
), scenarios AS (
    SELECT sku,
           CASE WHEN list_contains(terms, 'supplement facts') THEN 'supplement'
                WHEN class = 'coffee' AND kind = 'hot' THEN 'hot_coffee'
                WHEN class = 'candy' AND list_bool_or([term LIKE '%flour' FOR term IN terms])
                THEN 'flour_candy'
                WHEN class IN ('candy', 'gum') THEN 'plain_candy'
                WHEN class = 'water' AND kind = 'still' THEN 'water'
                WHEN class IN ('snack', 'bakery') THEN 'food'
                WHEN class = 'hygiene' THEN 'hygiene' END AS scenario
    FROM products
)
SELECT jurisdiction_code, scenario, count(*) AS row_count,
       count(*) FILTER (CASE
           WHEN scenario = 'hygiene' THEN eff_state_rate <> 0
           WHEN scenario = 'water' THEN eff_total_rate <> 0
           WHEN scenario IN ('flour_candy', 'food') THEN eff_total_rate <> known_local
           ELSE eff_total_rate <> known_full END) AS failed_rows,
       failed_rows = 0 AS passed
FROM taxed_exports JOIN known_rates USING (jurisdiction_code) JOIN scenarios USING (sku)
WHERE filing_period = '2025_Q4' AND scenario IS NOT NULL
GROUP BY jurisdiction_code, scenario
