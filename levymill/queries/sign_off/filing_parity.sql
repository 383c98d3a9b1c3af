WITH computed AS (
    SELECT filing_period, jurisdiction_code, sum(sales_tax_computed)::DECIMAL(28, 2) AS tax_computed
    FROM taxed_exports
    GROUP BY ALL
), filed AS (
    SELECT filing_period, jurisdiction_code, coalesce(sum(tax_filed), 0)::DECIMAL(28, 2) AS tax_filed
    FROM standing_filings
    GROUP BY ALL
)
SELECT coalesce(c.filing_period, f.filing_period) AS filing_period,
       coalesce(c.jurisdiction_code, f.jurisdiction_code) AS jurisdiction_code,
       tax_computed, tax_filed, (tax_computed - tax_filed)::DECIMAL(28, 2) AS difference,
       CASE WHEN tax_filed IS NULL THEN 'not_filed'
            WHEN tax_computed IS NULL THEN 'not_computed'
            WHEN abs(difference) <= 0.02 THEN 'ok'
            ELSE 'mismatch' END AS outcome
FROM computed c
FULL JOIN filed f ON c.filing_period IS NOT DISTINCT FROM f.filing_period
    AND c.jurisdiction_code IS NOT DISTINCT FROM f.jurisdiction_code
