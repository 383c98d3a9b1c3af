SELECT line_id, filing_period, jurisdiction_code,
       (row_number() OVER (stratum ORDER BY sha256('audit:' || line_id), line_id))::INT AS draw_no,
       net_sales, applied_rate, line_tax, count(*) OVER stratum AS stratum_lines,
       stratum_lines / least(stratum_lines, 25) AS weight
FROM sales_tax_fact
WINDOW stratum AS (PARTITION BY filing_period, jurisdiction_code)
QUALIFY draw_no <= 25
