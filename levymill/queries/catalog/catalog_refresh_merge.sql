WITH applied AS (
    SELECT sku, edition = 'refresh' AS is_refresh, row_number() OVER entries AS position, {
        gtin: last_value(gtin IGNORE NULLS) OVER entries,
        description: last_value(description IGNORE NULLS) OVER entries,
        product_class: last_value(product_class IGNORE NULLS) OVER entries,
        category: last_value(category IGNORE NULLS) OVER entries,
        label_terms: last_value(label_terms IGNORE NULLS) OVER entries,
        unit_cost: last_value(unit_cost IGNORE NULLS) OVER entries,
        replaced_by: last_value(replaced_by IGNORE NULLS) OVER entries,
        override_taxability: (last_value(tax_override IGNORE NULLS) OVER entries).taxability,
        override_by: (last_value(tax_override IGNORE NULLS) OVER entries).decided_by} AS so_far
    FROM product_catalog
    WHERE sku IS NOT NULL
    WINDOW entries AS (
        PARTITION BY sku ORDER BY edition = 'refresh', listed_on NULLS FIRST, entry_id)
), states AS (
    SELECT sku, arg_max(so_far, position) AS merged,
           arg_max(so_far, position) FILTER (NOT is_refresh) AS master
    FROM applied
    GROUP BY sku
)
SELECT sku, merged.*,
       CASE WHEN master IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM master THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM states
