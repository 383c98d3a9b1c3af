WITH cuts AS (
    SELECT DISTINCT jurisdiction_code, unnest([rate_effective_from, rate_effective_to + 1]) AS day
    FROM jurisdiction_rates
    WHERE rate_effective_from <= rate_effective_to
), pieces AS (
    SELECT jurisdiction_code, day AS valid_from,
           lead(day) OVER (PARTITION BY jurisdiction_code ORDER BY day) - 1 AS valid_to
    FROM cuts
)
SELECT jurisdiction_code, valid_from, valid_to,
       coalesce(sum(rate) FILTER (name = 'state'), 0)::DECIMAL(9, 6) AS state_rate,
       coalesce(sum(rate) FILTER (name <> 'state'), 0)::DECIMAL(9, 6) AS local_rate,
       coalesce(sum(rate), 0)::DECIMAL(9, 6) AS total_rate,
       count(*) AS rate_rows
FROM pieces JOIN distinct_rates USING (jurisdiction_code)
WHERE valid_from BETWEEN rate_effective_from AND rate_effective_to
GROUP BY ALL
