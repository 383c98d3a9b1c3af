-- The outcome for every device and day that a sale or a change of placement asks about.
WITH asked AS (
    SELECT device_number, txn_date AS day FROM normalize_orders
    UNION SELECT device_id, sale_date FROM dated_exports
    UNION SELECT device_number, coalesce(effective_from, DATE '-infinity') FROM machine_map
    UNION SELECT device_number, effective_to + 1 FROM machine_map
), found AS (
    SELECT a.device_number, day, count(p.device_number) AS placements,
           count(DISTINCT named_code) AS named, count(p.jurisdiction_code) AS coded,
           min(named_code) AS code
    FROM asked a
    LEFT JOIN named_placements p ON p.device_number = a.device_number
        AND (effective_from IS NULL OR effective_from <= day)
        AND (effective_to IS NULL OR effective_to >= day)
    GROUP BY ALL
)
SELECT device_number, day, CASE WHEN named = 1 THEN code END AS jurisdiction_code,
       CASE WHEN named > 1 THEN 'conflict'
            WHEN coded > 0 THEN 'code'
            WHEN named = 1 THEN 'zip'
            WHEN placements > 0 THEN 'unresolved'
            WHEN device_number IN (SELECT device_number FROM machine_map) THEN 'no_placement'
            ELSE 'unknown_device' END AS resolved_by
FROM found
