-- Machine-map rows with the jurisdiction that each names, by its code or else by its ZIP.
SELECT m.*,
       coalesce(m.jurisdiction_code, (
           SELECT CASE WHEN count(*) = 1 THEN min(j.jurisdiction_code) END
           FROM jurisdictions j
           WHERE list_contains(j.zips, m.zip))) AS named_code
FROM machine_map m
