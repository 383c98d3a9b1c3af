WITH undressed AS (
    SELECT f.*, replace(trim(raw_net_sales, $WS), '$', '') AS bare,
           CASE WHEN regexp_full_match(bare, '\(\d.*\)') THEN '-' || bare[2:-2] ELSE bare END
               AS signed,
           CASE WHEN regexp_full_match(signed, '[+-]?\d+,\d\d?') THEN replace(signed, ',', '.')
                WHEN regexp_full_match(signed, '[+-]?\d+(,\d{3})+(\.\d*)?')
                THEN replace(signed, ',', '')
                ELSE signed END AS plain,
           CASE WHEN regexp_full_match(plain, '[+-]?0*\d{0,9}(\.\d*)?')
                THEN round_even(TRY_CAST(plain AS DECIMAL(28, 18)), 2)::DECIMAL(20, 2) END AS amount
    FROM sales_tax_fact f JOIN parsed_orders USING (line_id)
    WHERE NOT amount_ok
)
SELECT filing_period, jurisdiction_code, count(*) AS unreadable_lines,
       count(amount) AS recovered_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS recovered_sales,
       coalesce(sum(round_even(amount * applied_rate, 2)), 0)::DECIMAL(28, 2) AS missed_tax
FROM undressed
GROUP BY ALL
