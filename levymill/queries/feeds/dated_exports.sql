-- Vendor rows, numbered, with their local sale time and date and their price after discount.
SELECT *,
       row_number() OVER (ORDER BY device_exports) AS row_id,
       timezone('America/Denver', timezone('UTC', sold_at)) AS sold_local,
       coalesce(sold_local::DATE, order_date) AS sale_date,
       (coalesce(extended_price, 0) - coalesce(discount, 0))::DECIMAL(18, 2) AS gross
FROM device_exports
