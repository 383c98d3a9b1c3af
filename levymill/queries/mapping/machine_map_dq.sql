WITH counted AS (
    SELECT *, count(*) AS repeats FROM machine_map GROUP BY ALL
), windows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, coalesce(effective_from, DATE '-infinity') AS first_day,
           coalesce(effective_to, DATE 'infinity') AS last_day
    FROM counted
), neighbours AS (
    SELECT w.id,
           bool_or(o.first_day <= w.last_day AND w.first_day <= o.last_day) AS shares_a_day,
           bool_or(w.effective_from - 1 BETWEEN o.first_day AND o.last_day) AS eve_is_held,
           bool_or(o.first_day < w.effective_from) AS earlier_is_held
    FROM windows w JOIN windows o ON o.device_number = w.device_number AND o.id <> w.id
    WHERE w.first_day <= w.last_day AND o.first_day <= o.last_day
    GROUP BY w.id
), findings AS (
    SELECT device_number, w.jurisdiction_code, w.jurisdiction_name, zip, effective_from,
           effective_to, unnest([
        CASE WHEN device_number IS NULL THEN 'NO_DEVICE' END,
        CASE WHEN repeats > 1 THEN 'DUPLICATE' END,
        CASE WHEN effective_from > effective_to THEN 'REVERSED' END,
        CASE WHEN w.jurisdiction_code IS NULL THEN 'NO_CODE'
             WHEN j.jurisdiction_code IS NULL THEN 'UNKNOWN_CODE'
             WHEN zip IS NOT NULL AND list_contains(zips, zip) IS NOT TRUE THEN 'ZIP_MISMATCH' END,
        CASE WHEN shares_a_day THEN 'OVERLAP' END,
        CASE WHEN earlier_is_held AND NOT eve_is_held THEN 'GAP' END]) AS issue
    FROM windows w
    LEFT JOIN neighbours USING (id)
    LEFT JOIN jurisdictions j ON j.jurisdiction_code = w.jurisdiction_code
)
SELECT * FROM findings WHERE issue IS NOT NULL
