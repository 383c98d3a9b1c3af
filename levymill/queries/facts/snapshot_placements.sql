-- Each device's jurisdiction and ZIP on the snapshot day.
SELECT device_number,
       CASE WHEN count(DISTINCT jurisdiction_code) = 1 THEN min(jurisdiction_code) END
           AS jurisdiction_code,
       CASE WHEN count(DISTINCT zip) = 1 THEN min(zip) END AS zip
FROM machine_map
WHERE device_number IS NOT NULL AND coalesce(effective_from <= DATE '2025-10-01', true)
    AND coalesce(effective_to >= DATE '2025-10-01', true)
GROUP BY device_number
