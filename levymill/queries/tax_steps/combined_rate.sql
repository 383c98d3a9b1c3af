SELECT jurisdiction_code, count(device_number) AS device_count, local_rate,
       total_rate AS combined_rate
FROM rate_timeline LEFT JOIN snapshot_placements USING (jurisdiction_code)
WHERE DATE '2025-10-01' BETWEEN valid_from AND valid_to
GROUP BY ALL
