SELECT class_category, 'BLANK_KEY' AS issue, count(*) AS row_count
FROM taxability_map WHERE class_category IS NULL GROUP BY class_category
UNION ALL
SELECT class_category, 'DUPLICATE_KEY', count(*)
FROM taxability_map WHERE class_category IS NOT NULL GROUP BY class_category HAVING count(*) > 1
UNION ALL
SELECT class_category, 'CONFLICT', count(*)
FROM taxability_map WHERE class_category IS NOT NULL
GROUP BY class_category HAVING count(DISTINCT assumed_taxability) > 1
UNION ALL
SELECT class_category, 'BAD_TAXABILITY', count(*)
FROM taxability_map
WHERE coalesce(assumed_taxability, '') NOT IN ('Taxable', 'Exempt', 'Local Only')
GROUP BY class_category
