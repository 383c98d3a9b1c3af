WITH sale_days AS (
    SELECT DISTINCT device_number, txn_date FROM normalize_orders WHERE txn_date IS NOT NULL
), silences AS (
    SELECT device_number, txn_date AS last_sale,
           lead(txn_date) OVER (PARTITION BY device_number ORDER BY txn_date) AS next_sale
    FROM sale_days
), silent AS (
    SELECT *, last_sale + unnest(range(1, next_sale - last_sale))::INT AS day
    FROM silences
    WHERE next_sale - last_sale > 14
)
SELECT device_number, last_sale, next_sale, (next_sale - last_sale - 1)::INT AS silent_days,
       count(DISTINCT day)::INT AS placed_days
FROM silent JOIN machine_map USING (device_number)
WHERE day BETWEEN coalesce(effective_from, day) AND coalesce(effective_to, day)
GROUP BY ALL
HAVING placed_days >= 14
