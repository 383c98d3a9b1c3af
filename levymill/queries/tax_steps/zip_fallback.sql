SELECT device_number, zip, effective_from, effective_to, named_code
FROM named_placements
WHERE jurisdiction_code IS NULL
