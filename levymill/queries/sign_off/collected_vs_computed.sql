WITH compared AS (
    SELECT *, coalesce(tax_collected, 0) AS booked, sales_tax_computed AS computed
    FROM taxed_exports
)
SELECT device_id, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS row_count,
       count(*) FILTER (booked <> computed) AS differing_rows,
       sum(booked)::DECIMAL(28, 2) AS tax_collected, sum(computed)::DECIMAL(28, 2) AS tax_computed,
       sum(greatest(computed - booked, 0))::DECIMAL(28, 2) AS under_collected,
       sum(greatest(booked - computed, 0))::DECIMAL(28, 2) AS over_collected
FROM compared
GROUP BY ALL
