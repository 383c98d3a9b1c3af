WITH named AS (
    SELECT line_id, line_tax, applied_rate, coalesce(nullif(name, ''), 'unnamed') AS label,
           coalesce(sum(rate) FILTER (is_due), 0)::DECIMAL(20, 6) AS part
    FROM line_rates
    GROUP BY ALL
), shares AS (
    SELECT *, (abs(line_tax) * 100)::HUGEINT AS cents,
           cents * (part * 1000000)::HUGEINT * sign(applied_rate) AS dividend,
           greatest((abs(applied_rate) * 1000000)::HUGEINT, 1) AS divisor,
           (dividend % divisor + divisor) % divisor AS remainder,
           (dividend - remainder) // divisor AS whole
    FROM named
), dealt AS (
    SELECT *, whole + (row_number() OVER (PARTITION BY line_id ORDER BY remainder DESC, label)
                       <= cents - sum(whole) OVER (PARTITION BY line_id))::INT AS own_cents
    FROM shares
)
SELECT line_id, label AS component, coalesce(part, 0)::DECIMAL(9, 6) AS component_rate,
       coalesce(sign(f.line_tax) * own_cents::BIGINT * 0.01, 0)::DECIMAL(18, 2) AS component_tax
FROM sales_tax_fact f LEFT JOIN dealt USING (line_id)
