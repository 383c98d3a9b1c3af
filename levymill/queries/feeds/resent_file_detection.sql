WITH contents AS (
    SELECT source_file,
           to_json([txn_date, device_number, sku, product_desc, qty::VARCHAR, net_sales, txn_status])
               ::VARCHAR AS content,
           count(*) AS repeats, min(received_at) AS received_at
    FROM order_details
    GROUP BY ALL
), files AS (
    SELECT source_file, min(received_at) AS received_at, count(*) AS size
    FROM contents
    GROUP BY source_file
), in_common AS (
    SELECT a.source_file AS copy_file, b.source_file AS original_file, count(*) AS shared,
           bool_and(a.repeats = b.repeats) AS equally_often
    FROM contents a JOIN contents b USING (content)
    GROUP BY ALL
)
SELECT copy_file, original_file, c.size AS copy_contents, shared AS shared_contents,
       equally_often AND shared = c.size AND shared = o.size AS is_identical
FROM in_common
JOIN files c ON c.source_file = copy_file
JOIN files o ON o.source_file = original_file
WHERE (o.received_at, original_file) < (c.received_at, copy_file) AND shared * 100 >= c.size * 80
