SELECT jurisdiction_code, component, rate, rate_effective_from, rate_effective_to,
       count(*) AS line_count, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM line_rates
GROUP BY ALL
