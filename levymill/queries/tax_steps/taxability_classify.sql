SELECT assumed_taxability,
       CASE WHEN lower(assumed_taxability) LIKE '%local%'
                AND lower(assumed_taxability) LIKE '%only%'
            THEN 'Local Only'
            WHEN lower(assumed_taxability) LIKE '%exempt%' THEN 'Exempt'
            ELSE 'Taxable' END AS taxability,
       count(*) AS row_count
FROM sku_tax_class
GROUP BY assumed_taxability
