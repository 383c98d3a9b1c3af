WITH RECURSIVE reachable(sku, other) AS (
    SELECT sku, sku FROM taxability_override
    UNION
    SELECT r.sku, b.sku
    FROM reachable r
    JOIN catalog_gtins a ON a.sku = r.other
    JOIN catalog_gtins b ON b.canonical_gtin = a.canonical_gtin
)
SELECT r.sku, min(other) AS cluster_sku, count(*) AS cluster_size,
       min(assumed_taxability_final) FILTER (other = r.sku) AS taxability,
       count(DISTINCT assumed_taxability_final) > 1 AS is_mixed
FROM reachable r JOIN taxability_override t ON t.sku = r.other
GROUP BY r.sku
