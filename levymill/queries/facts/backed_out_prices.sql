-- The tax inside each price that occurs, at each rate that it occurs with, in whole numbers.
WITH asked AS (
    SELECT DISTINCT gross AS price, unnest([eff_total_rate, unwaived_rate]) AS rate
    FROM rated_exports
), divided AS (
    SELECT *, (abs(price)::DECIMAL(24, 2) * 100)::HUGEINT * 1000000 AS dividend,
           1000000 + (greatest(rate, 0)::DECIMAL(20, 6) * 1000000)::HUGEINT AS divisor,
           dividend // divisor AS whole,
           whole + (2 * (dividend % divisor) + whole % 2 > divisor)::INT AS sale_cents
    FROM asked
)
SELECT price, rate, (price - sign(price) * sale_cents::BIGINT * 0.01)::DECIMAL(18, 2) AS tax
FROM divided
