-- The filings that no later one amends.
SELECT * FROM filed_returns
QUALIFY row_number() OVER (
    PARTITION BY license_no, device_number, filing_period, jurisdiction_code
    ORDER BY filed_on DESC NULLS LAST, filing_id DESC) = 1
