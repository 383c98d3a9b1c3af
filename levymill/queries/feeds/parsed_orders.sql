-- Order lines with their typed values beside the text that they came from.
WITH trimmed AS (
    SELECT *, trim(txn_date, $WS) AS date_text, trim(net_sales, $WS) AS amount_text
    FROM order_details
), pieces AS (
    SELECT *,
           regexp_extract(date_text, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS iso_date,
           regexp_extract(date_text, '^(\d\d?/\d\d?/\d{4})([ T]|$)', 1) AS us_date,
           coalesce(regexp_full_match(amount_text, '[+-]?0*\d{0,9}(\.\d*)?')
                    AND regexp_matches(amount_text, '\d'), false) AS amount_ok,
           '0' || regexp_extract(amount_text, '^[+-]?0*(\d*)', 1) AS dollars,
           regexp_extract(amount_text, '\.(\d*)', 1) || '00' AS fraction
    FROM trimmed
), numbers AS (
    SELECT *,
           coalesce(try_strptime(iso_date, '%Y-%m-%d'), try_strptime(us_date, '%m/%d/%Y')) AS moment,
           TRY_CAST(dollars || fraction[1:2] AS BIGINT) AS cents,
           rtrim(fraction[3:], '0') AS rest
    FROM pieces
)
SELECT line_id,
       CASE WHEN year(moment) > 0 THEN moment::DATE END AS txn_date,
       device_number, sku, product_desc, qty,
       (CASE WHEN amount_ok THEN cents + (rest > '5' OR rest = '5' AND cents % 2 = 1)::INT ELSE 0 END
        * CASE WHEN amount_text LIKE '-%' THEN -0.01 ELSE 0.01 END)::DECIMAL(18, 2) AS net_sales,
       amount_ok,
       coalesce(upper(trim(txn_status, $WS)) IN ('PAID', 'APPROVED', 'SUCCESSFUL CHARGE'), false)
           AS is_paid,
       numbers.txn_date AS raw_txn_date, numbers.net_sales AS raw_net_sales,
       txn_status, source_file, received_at
FROM numbers
