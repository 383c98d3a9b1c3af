-- The sentinel jurisdictions with their known full and local-only rates.
SELECT * FROM (VALUES ('80104', 0.081, 0.052), ('80124', 0.075, 0.046))
    AS known(jurisdiction_code, known_full, known_local)
