WITH reached AS (
    SELECT *, max(rate_effective_to) OVER (
        PARTITION BY jurisdiction_code, name
        ORDER BY rate_effective_from, rate_effective_to, rate NULLS FIRST, component
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM distinct_rates
    WHERE jurisdiction_code IS NOT NULL AND name <> '' AND rate_effective_from <= rate_effective_to
), findings AS (
    SELECT *, unnest([
        CASE WHEN jurisdiction_code IS NULL OR name = '' THEN 'MISSING_KEY' END,
        CASE WHEN rate_effective_from IS NULL OR rate_effective_to IS NULL THEN 'MISSING_BOUND' END,
        CASE WHEN rate_effective_from > rate_effective_to THEN 'REVERSED' END,
        CASE WHEN rate IS NULL OR rate < 0 OR rate >= 1 THEN 'BAD_RATE' END,
        CASE WHEN repeats > 1 THEN 'DUPLICATE' END]) AS issue
    FROM distinct_rates
    UNION ALL BY NAME
    SELECT *, 'OVERLAP' AS issue, rate_effective_from AS issue_from,
           least(rate_effective_to, reach) AS issue_to
    FROM reached WHERE rate_effective_from <= reach
    UNION ALL BY NAME
    SELECT *, 'GAP' AS issue, reach + 1 AS issue_from, rate_effective_from - 1 AS issue_to
    FROM reached WHERE rate_effective_from > reach + 1
)
SELECT jurisdiction_code, component, rate, rate_effective_from, rate_effective_to, issue,
       issue_from, issue_to
FROM findings
WHERE issue IS NOT NULL
