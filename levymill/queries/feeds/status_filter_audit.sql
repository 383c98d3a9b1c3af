WITH labelled AS (
    SELECT year(txn_date) || '_Q' || quarter(txn_date) AS filing_period,
           nullif(upper(trim(txn_status, $WS)), '') AS txn_status, is_paid AS is_kept, net_sales
    FROM parsed_orders
)
SELECT filing_period, txn_status, is_kept, count(*) AS line_count,
       sum(net_sales)::DECIMAL(28, 2) AS net_sales,
       count(*) / sum(count(*)) OVER (PARTITION BY filing_period) AS line_share
FROM labelled
GROUP BY filing_period, txn_status, is_kept
