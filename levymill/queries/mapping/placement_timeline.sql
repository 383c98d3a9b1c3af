WITH changes AS (
    SELECT * FROM device_days
    WHERE device_number IS NOT NULL AND day IS NOT NULL
    QUALIFY (jurisdiction_code, resolved_by) IS DISTINCT FROM
        lag((jurisdiction_code, resolved_by)) OVER (PARTITION BY device_number ORDER BY day)
)
SELECT device_number, nullif(day, DATE '-infinity') AS valid_from,
       lead(day) OVER (PARTITION BY device_number ORDER BY day) - 1 AS valid_to,
       jurisdiction_code, resolved_by
FROM changes
QUALIFY resolved_by NOT IN ('no_placement', 'unknown_device')
