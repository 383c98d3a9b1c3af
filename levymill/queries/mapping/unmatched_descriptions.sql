SELECT nullif(upper(regexp_replace(trim(product_desc, $WS), '[' || $WS || ']+', ' ', 'g')), '')
           AS description,
       reason, reason = 'NO_CLASS' AS is_critical, count(*) AS line_count,
       count(DISTINCT sku) AS sku_count, sum(e.net_sales)::DECIMAL(28, 2) AS net_sales
FROM mapping_exceptions e JOIN order_details USING (line_id)
WHERE reason IN ('NO_CLASS', 'EXCEPTION_PENDING')
GROUP BY ALL
